"""Full load pipeline, from landed CSV files to a validated star schema."""

from collections.abc import Mapping
from datetime import datetime

from starsmith.plans.loads import load_bronze, load_gold, load_silver
from starsmith.quality.suites import validate
from starsmith.sources.csv_feed import CsvRules
from starsmith.sources.delivery import get_feed_folders
from starsmith.storage.audit import Load
from starsmith.storage.warehouse import Warehouse


def load_warehouse(
    warehouse: Warehouse,
    landing: str | Mapping[str, str],
    as_of: datetime,
    rules: CsvRules = CsvRules(),
    strict: bool = False,
    resume: bool = False,
    ignore_case: bool = False,
) -> Load:
    """Load all three layers from a landing directory or a path per feed, and validate them.

    Failed checks are recorded but don't remove any rows. With ``resume``, tables completed by the
    latest load are kept and only the rest are built. ``ignore_case`` is passed to ``load_gold``.
    """
    load = Load(warehouse, resume)
    load_bronze(
        load,
        landing if isinstance(landing, Mapping) else get_feed_folders(landing),
        rules,
    )
    load_silver(load, as_of, strict=strict)
    load_gold(load, ignore_case=ignore_case)
    with load.step("quality"):
        validate(warehouse, as_of.date())
    return load
