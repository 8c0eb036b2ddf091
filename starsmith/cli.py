"""Load, update, validate and query a sales warehouse."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from starsmith.catalog import all_queries
from starsmith.incremental.nightly import update_warehouse
from starsmith.plans.full_load import load_warehouse
from starsmith.plans.loads import refresh_source
from starsmith.quality.suites import validate
from starsmith.schemas import BRONZE, CHANGE_FEEDS, DELETIONS
from starsmith.session import build_session
from starsmith.sources.csv_feed import CsvRules
from starsmith.sources.delivery import get_feed_folders
from starsmith.sources.tables import read_changes, read_table
from starsmith.storage.audit import read_load_log
from starsmith.storage.files import Folder
from starsmith.storage.scratch import scratch_scope
from starsmith.storage.warehouse import Warehouse
from starsmith.streaming.ingest import feed_totals, ingest_feeds
from starsmith.streaming.sinks import drain_streams

FAILED_CHECKS_STATUS = 3

_REPEATABLE_ARG_KWARGS = {"action": "append", "default": []}


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("starsmith").setLevel(logging.INFO)
    with scratch_scope():
        return options.command(options) or 0


def _load(options: argparse.Namespace) -> None:
    """Rebuild all three layers from CSV files, and validate them."""
    paths = get_feed_folders(options.landing) | dict(options.feed)
    switches = {
        name: getattr(options, name) for name in ("strict", "resume", "ignore_case")
    }
    load = load_warehouse(
        _open_warehouse(options),
        paths,
        options.as_of,
        _build_csv_rules(options),
        **switches,
    )
    _output_result(load.outcome().orderBy("layer", "table_name"), options)


def _ingest(options: argparse.Namespace) -> None:
    """Append the CSV files that have landed since the last run to the raw layer."""
    warehouse = _open_warehouse(options)
    folders = get_feed_folders(options.landing) | dict(options.feed)
    drain_streams(*ingest_feeds(warehouse, folders, _build_csv_rules(options)))
    warehouse.publish_all()
    _output_result(feed_totals(warehouse), options)


def _refresh(options: argparse.Namespace) -> None:
    """Reload one source from its CSV files, and rebuild only what depends on it."""
    warehouse = _open_warehouse(options)
    load = refresh_source(
        warehouse,
        options.source,
        options.path,
        options.as_of,
        _build_csv_rules(options),
    )
    _output_result(load.outcome().orderBy("layer", "table_name"), options)


def _update(options: argparse.Namespace) -> None:
    """Merge the nightly changes and deletions that a folder has, and update the star."""
    warehouse = _open_warehouse(options)
    spark = warehouse.spark
    folder = Folder(warehouse.spark, options.changes)
    sources = [
        source for source, feed in CHANGE_FEEDS.items() if f"{feed}.parquet" in folder
    ]
    has_deletions = f"{DELETIONS}.parquet" in folder
    if not sources and not has_deletions:
        raise FileNotFoundError(f"no changes in {folder.path}")
    deletions = read_table(spark, folder.path, DELETIONS) if has_deletions else None
    changes = read_changes(spark, folder.path, sources)
    load = update_warehouse(warehouse, changes, options.as_of, deletions=deletions)
    _output_result(load.outcome().orderBy("layer", "table_name"), options)


def _compact(options: argparse.Namespace) -> None:
    """Fold the appends and merges of every table into fewer files."""
    warehouse = _open_warehouse(options)
    for layer, name in warehouse.stored_tables():
        warehouse.table(layer, name).compact()
    warehouse.publish_all()


def _validate(options: argparse.Namespace) -> int:
    """Run all checks. The exit status tells whether any has findings."""
    verdicts = validate(_open_warehouse(options), options.as_of.date())
    _output_result(verdicts, options)
    return 0 if verdicts.filter("NOT passed").isEmpty() else FAILED_CHECKS_STATUS


def _sql(options: argparse.Namespace) -> None:
    """Run Spark SQL on the warehouse's tables, named as in gold.fact_sales."""
    warehouse = _open_warehouse(options)
    warehouse.publish_all()
    _output_result(warehouse.spark.sql(options.statement), options)


def _log(options: argparse.Namespace) -> None:
    """Show the record of all loads, latest step first."""
    steps = read_load_log(_open_warehouse(options))
    _output_result(steps.orderBy("started_at", "ended_at", ascending=False), options)


def _run(options: argparse.Namespace) -> None:
    """Run a report, check, model or job by name on a warehouse or a folder of Parquet extracts."""
    query = all_queries()[options.name]
    spark = _create_session(options)
    target = Warehouse(spark, options.warehouse or options.location)
    offered = {
        "warehouse": target if options.warehouse or "bronze" in target.folder else None,
        "as_of": options.as_of,
        "cutoff": options.cutoff,
        "period": options.period,
    }
    accepted = inspect.signature(query).parameters
    chosen = {
        name: value for name, value in offered.items() if value and name in accepted
    }
    _output_result(query(spark, options.location, **chosen), options)


def _list(_: argparse.Namespace) -> None:
    """List everything that can be run by name."""
    for name, query in all_queries().items():
        print(f"{name:30}{inspect.getdoc(query).splitlines()[0].replace('``', '')}")


def _create_session(options: argparse.Namespace) -> SparkSession:
    return build_session({"spark.log.level": "ERROR"} | dict(options.conf))


def _open_warehouse(options: argparse.Namespace) -> Warehouse:
    return Warehouse(_create_session(options), options.warehouse)


def _build_csv_rules(options: argparse.Namespace) -> CsvRules:
    return CsvRules(
        options.quoted, options.max_bad_lines if options.max_bad_lines >= 0 else None
    )


def _output_result(result: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=False)


def _assignment(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starsmith", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, *positionals: str) -> argparse.ArgumentParser:
        own = commands.add_parser(run.__name__.strip("_"), help=run.__doc__)
        own.set_defaults(command=run)
        for name in positionals:
            own.add_argument(name)
        if "landing" in positionals:
            own.add_argument(
                "--feed",
                **_REPEATABLE_ARG_KWARGS,
                type=_assignment,
                metavar="TABLE=PATH",
            )
        _add_common_options(own.add_argument)
        return own

    option = command(_load, "warehouse", "landing").add_argument
    _add_csv_options(option)
    option("--strict", action="store_true", help="fail on values that can't be typed")
    option(
        "--resume",
        action="store_true",
        help="finish the latest load rather than start anew",
    )
    option(
        "--ignore-case",
        action="store_true",
        help="match business keys whatever their case",
    )

    option = command(_refresh, "warehouse").add_argument
    option("source", choices=BRONZE)
    option("path")
    _add_csv_options(option)

    _add_csv_options(command(_ingest, "warehouse", "landing").add_argument)
    command(_update, "warehouse", "changes")
    command(_compact, "warehouse")
    command(_validate, "warehouse")
    command(_sql, "warehouse", "statement")
    command(_log, "warehouse")
    command(_list)

    option = command(_run).add_argument
    option("name", choices=all_queries(), metavar="name")
    option("location")
    option(
        "--warehouse",
        help="where to store tables; by default the location, if it is one",
    )
    option(
        "--cutoff",
        type=date.fromisoformat,
        help="the last day that a model learns from",
    )
    option(
        "--period",
        type=date.fromisoformat,
        nargs=2,
        help="the first and last day to report",
    )
    return parser


def _add_common_options(option: Callable) -> None:
    option(
        "--as-of",
        type=datetime.fromisoformat,
        default=datetime.now(),
        help="default: now",
    )
    option("--output", help="write the whole result to this new folder as Parquet")
    option("--rows", type=int, default=40, help="how many rows to print otherwise")
    option(
        "--conf", **_REPEATABLE_ARG_KWARGS, type=_assignment, metavar="SETTING=VALUE"
    )


def _add_csv_options(option: Callable) -> None:
    option("--quoted", action="store_true", help="fields may be in double quotes")
    option(
        "--max-bad-lines",
        type=int,
        default=CsvRules.max_bad_lines,
        help="per file; -1 is any",
    )
