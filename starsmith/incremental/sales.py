"""Track monthly revenue across late-arriving and corrected order lines."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    unix_date,
    when,
)

from starsmith.functions.amounts import total
from starsmith.functions.dates import month_label, month_start
from starsmith.incremental.current import RAW_VERSION
from starsmith.incremental.journal import BASE_LOAD_KEY, has_key, record_key
from starsmith.operators.lookup import lookup
from starsmith.operators.staging import materialize
from starsmith.plans.cleansing import clean_sales
from starsmith.schemas import SALES
from starsmith.storage.scratch import scratch_scope
from starsmith.storage.table import NULL_PARTITION, KeyedTable, PartitionedTable

_FIRST_LOAD = "first_load"
_SALES_VERSION = "sales_version"
# Per month: initial-load totals, current totals, and the number of lines from the change feed.
_MEASURES = ("old_lines", "old_revenue", "lines", "revenue", "changed_lines")
_REVENUE_DELTA_COLUMNS = ("added_revenue", "corrected_revenue", "replaced_revenue")
# Sentinel extract date for lines from the initial load.
_INITIAL_LOAD_DATE = date(1600, 1, 1)


def refresh_summary(
    summary: PartitionedTable, sales: KeyedTable, raw: DataFrame
) -> set[str]:
    """Incrementally refresh the monthly summary from ``sales`` and return the rewritten months.

    The baseline comes from the initial load's ``raw`` lines. The summary records the sales version
    it reflects, then subtracts lines deleted since that version and adds lines inserted since.
    """
    sales_version = sales.version()
    initial_load_id = [
        sales_version.notes[BASE_LOAD_KEY],
        sales_version.notes[RAW_VERSION],
    ]
    notes = {_FIRST_LOAD: initial_load_id, _SALES_VERSION: sales_version.number}
    if summary.note(_FIRST_LOAD) != initial_load_id:
        baseline = _aggregate_by_month(
            clean_sales(raw).withColumn("extract_date", lit(None)), 1
        )
        baseline = baseline.withColumnsRenamed(
            {"lines": "old_lines", "revenue": "old_revenue"}
        )
        summary.load(
            _sum_monthly_totals(baseline, _aggregate_by_month(sales.read(), 1)),
            "month",
            **notes
        )
        return summary.parts_changed_since(0)
    if summary.note(_SALES_VERSION) == sales_version.number:
        return set()

    deleted, inserted = sales.changes_since(summary.note(_SALES_VERSION))
    with scratch_scope():
        deltas = _sum_monthly_totals(
            _aggregate_by_month(deleted, -1), _aggregate_by_month(inserted, 1)
        )
        deltas = materialize(
            deltas.filter("lines != 0 OR revenue != 0 OR changed_lines != 0")
        )
        months = {
            row.month or NULL_PARTITION for row in deltas.select("month").collect()
        }
        totals = _sum_monthly_totals(summary.read_parts(months), deltas).filter(
            "old_lines + lines > 0"
        )
        summary.exchange(months, totals, **notes)
    return months


def compare_with_initial_load(summary: DataFrame) -> DataFrame:
    """Return initial and current monthly totals, flagging months with added or removed lines."""
    return summary.selectExpr(
        "month",
        "old_lines",
        "lines AS new_lines",
        "old_revenue",
        "revenue AS new_revenue",
        "changed_lines > 0 OR lines != old_lines AS affected",
    )


def compute_restatements(raw: DataFrame, changes: DataFrame) -> DataFrame:
    """Return monthly line counts, revenue and revenue deltas as of each extract date.

    Extracts are not replayed. A line is valid from its extract date until the next extract that
    contains its key, so each total is a cumulative sum of additions and retractions by date.
    """
    month, as_of = col("month"), col("as_of")
    extract_dates = [
        row.extract_date for row in changes.select("extract_date").distinct().collect()
    ]
    deltas = materialize(_compute_nightly_deltas(raw, changes))
    exploded_dates = explode(lit(extract_dates).cast("array<date>")).alias("as_of")
    date_spine = deltas.select(month).distinct().select(month, exploded_dates)
    cumulative_window = Window.partitionBy(month).orderBy(as_of)
    net_delta = (
        col("added_revenue") + col("corrected_revenue") - col("replaced_revenue")
    )
    return (
        deltas.unionByName(date_spine, allowMissingColumns=True)
        .groupBy(month, as_of)
        .agg(*(total(name).alias(name) for name in ("lines", *_REVENUE_DELTA_COLUMNS)))
        .withColumn("line_count", F.sum("lines").over(cumulative_window))
        .withColumn("revenue", F.sum(net_delta).over(cumulative_window))
        .filter((as_of > _INITIAL_LOAD_DATE) & expr("line_count > 0 OR lines < 0"))
        .select(
            as_of,
            month_label(month).alias("month"),
            "line_count",
            "revenue",
            *_REVENUE_DELTA_COLUMNS
        )
    )


def _aggregate_by_month(lines: DataFrame, sign: int) -> DataFrame:
    return (
        lines.groupBy(month_start("sls_order_dt").alias("month"))
        .agg(
            (sign * count("*")).alias("lines"),
            (sign * total("sls_sales")).alias("revenue"),
            (sign * count("extract_date")).alias("changed_lines"),
        )
        .withColumn("month", month_label("month"))
    )


def _sum_monthly_totals(left: DataFrame, right: DataFrame) -> DataFrame:
    combined = left.unionByName(right, allowMissingColumns=True)
    sums = (total(name).alias(name) for name in _MEASURES if name in combined.columns)
    return combined.groupBy("month").agg(*sums)


def _compute_nightly_deltas(raw: DataFrame, changes: DataFrame) -> DataFrame:
    """Return line count and revenue deltas per month and extract date (``as_of``).

    The initial load is aggregated by month. Only its keys, months and amounts join the changes.
    """
    key_exprs = record_key(SALES)
    extract_date = col("extract_date")

    def clean_and_project(lines: DataFrame) -> DataFrame:
        value_exprs = {"month": month_start("sls_order_dt"), "amount": col("sls_sales")}
        return (
            clean_sales(lines)
            .withColumns(key_exprs | value_exprs)
            .select(*key_exprs, extract_date, *value_exprs)
        )

    def aggregate_lines(lines: DataFrame, *group_columns: str) -> DataFrame:
        aggregates = count("*").alias("lines"), F.sum("amount").alias("amount")
        return lines.groupBy(*group_columns, extract_date, "month").agg(*aggregates)

    initial_lines = clean_and_project(
        raw.withColumn("extract_date", lit(_INITIAL_LOAD_DATE))
    )
    change_totals = materialize(
        aggregate_lines(
            clean_and_project(changes.filter(has_key(SALES)).distinct()), *key_exprs
        )
    )
    superseded_lines = lookup(
        initial_lines, change_totals.select(*key_exprs), list(key_exprs), "left_semi"
    )
    # One row per key, extract date and month, so the date range bounds window partition size.
    asc_window = Window.partitionBy(*key_exprs).orderBy(unix_date(extract_date))
    desc_window = Window.partitionBy(*key_exprs).orderBy(unix_date(extract_date).desc())
    adjacent_dates = {
        "earlier": F.max(extract_date).over(
            asc_window.rangeBetween(Window.unboundedPreceding, -1)
        ),
        "until": F.min(extract_date).over(
            desc_window.rangeBetween(Window.unboundedPreceding, -1)
        ),
    }
    line_versions = (
        change_totals.withColumn("comes", lit(True))
        .unionByName(
            aggregate_lines(superseded_lines, *key_exprs), allowMissingColumns=True
        )
        .withColumns(adjacent_dates)
    )
    initial_totals = aggregate_lines(initial_lines).withColumn("comes", lit(True))

    def build_delta(as_of: Column, sign: int, kind: Column) -> Column:
        return struct(as_of.alias("as_of"), lit(sign).alias("sign"), kind.alias("kind"))

    added, corrected, replaced = map(lit, _REVENUE_DELTA_COLUMNS)
    addition_kind = when(isnull("earlier"), added).otherwise(corrected)
    addition = when(col("comes"), build_delta(extract_date, 1, addition_kind))
    retraction = when(isnotnull("until"), build_delta(col("until"), -1, replaced))
    amounts = (
        F.sum(when(col("kind") == name, col("amount"))).alias(name)
        for name in _REVENUE_DELTA_COLUMNS
    )
    return (
        line_versions.unionByName(initial_totals, allowMissingColumns=True)
        .select("month", "lines", "amount", inline(array(addition, retraction)))
        .filter(isnotnull("sign"))
        .groupBy("month", "as_of")
        .agg(F.sum(col("sign") * col("lines")).alias("lines"), *amounts)
    )
