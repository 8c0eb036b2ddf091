"""Data quality checks for the raw layer. Each returns its violations; empty means it passed."""

from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    desc,
    isnotnull,
    isnull,
    lead,
    lit,
    lower,
    rtrim,
    trim,
    when,
    zeroifnull,
)

from starsmith.functions import codes
from starsmith.functions.amounts import (
    amounts_are_consistent,
    holds,
    repaired_price,
    repaired_sales,
)
from starsmith.functions.parsing import compact_date, iso_date, whole_number
from starsmith.operators.lookup import lookup
from starsmith.operators.ordering import add_group_row_number
from starsmith.operators.staging import materialize, union_all
from starsmith.operators.versions import get_latest_per_key
from starsmith.plans.cleansing import CUSTOMER_PRECEDENCE, SALES_AMOUNTS, SALES_DATES
from starsmith.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
)
from starsmith.session import run_in_parallel

EARLIEST_PLAUSIBLE_BIRTHDATE = date(1945, 1, 1)

_ID_COLUMNS = {CUSTOMERS: "cst_id", PRODUCTS: "prd_id"}
_DISPLAY_TEXT_COLUMNS = {
    CUSTOMERS: ("cst_firstname", "cst_lastname"),
    PRODUCTS: ("prd_nm",),
    CATEGORIES: ("cat", "subcat", "maintenance"),
}
# Each entry is (table, foreign key column, referenced table, referenced column).
_TEXT_JOIN_KEYS = (
    (SALES, "sls_prd_key", PRODUCTS, "prd_key"),
    (PRODUCTS, "cat_id", CATEGORIES, "id"),
    (CUSTOMERS, "cst_key", DEMOGRAPHICS, "cid"),
    (CUSTOMERS, "cst_key", LOCATIONS, "cid"),
)


def count_values(
    df: DataFrame,
    columns: Sequence[str],
    predicate: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Return the ``row_count`` per ``column_name`` and ``raw_value``, using a single scan."""
    string_df = df.select(*(col(name).cast("string") for name in columns))
    values = string_df.unpivot([], list(columns), "column_name", "raw_value")
    if predicate:
        values = values.filter(predicate(col("raw_value")))
    return values.groupBy("column_name", "raw_value").agg(count("*").alias("row_count"))


def with_table_name(table_name: str, df: DataFrame) -> DataFrame:
    """Prepend a ``table_name`` column identifying the source table."""
    return df.select(lit(table_name).alias("table_name"), "*")


def find_duplicate_ids(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Return customer and product ids that are duplicated or null."""
    ids = union_all(
        with_table_name(table, raw[table].select(col(column).alias("id")))
        for table, column in _ID_COLUMNS.items()
    )
    id_counts = ids.groupBy("table_name", "id").agg(count("*").alias("duplicate_count"))
    return id_counts.filter((col("duplicate_count") > 1) | isnull("id"))


def find_superseded_customers(customers: DataFrame) -> DataFrame:
    """Return customer records superseded by a later record; ``flag_last`` is their recency rank."""
    duplicate_ids = materialize(customers.groupBy("cst_id").count().filter("count > 1"))
    duplicates = lookup(
        customers, duplicate_ids, "cst_id", "left_semi", frequency="count"
    )
    latest_first = [desc(name) for name in CUSTOMER_PRECEDENCE]
    ranked = add_group_row_number(duplicates, ["cst_id"], latest_first, "flag_last")
    return ranked.filter(col("flag_last") > 1)


def find_untrimmed_text(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Return names and category values with leading or trailing spaces."""
    untrimmed = union_all(
        with_table_name(
            table, count_values(raw[table], columns, lambda text: text != trim(text))
        )
        for table, columns in _DISPLAY_TEXT_COLUMNS.items()
    )
    return untrimmed.select(
        "table_name",
        "column_name",
        "raw_value",
        col("raw_value").startswith(" ").alias("has_leading"),
        col("raw_value").endswith(" ").alias("has_trailing"),
        "row_count",
    )


def find_product_rule_violations(versions: DataFrame) -> DataFrame:
    """Return product versions with no valid cost, or whose start sorts after their end."""
    return _filter_flagged_rows(
        versions,
        bad_cost=~holds(whole_number("prd_cost") >= 0),
        starts_after_end=col("prd_start_dt") > col("prd_end_dt"),
    )


def find_invalid_sales_dates(sales: DataFrame) -> DataFrame:
    """Return the date strings that cleansing converts to null, with the reason for each."""
    invalid = count_values(
        sales,
        SALES_DATES,
        lambda text: isnotnull(text) & isnull(compact_date("raw_value")),
    )
    text = rtrim("raw_value")
    reason = (
        when(text.rlike(r"\A(-\d+|\+?0+)\z"), "not_positive")
        .when(text.rlike(r"\A\d{8}\z"), "no_such_day")
        .otherwise("wrong_form")
    )
    return invalid.select(
        "column_name", "raw_value", reason.alias("reason"), "row_count"
    )


def find_misordered_sales_dates(sales: DataFrame) -> DataFrame:
    """Return order lines whose order date is after their ship or due date, compared as strings."""
    order_dt = col("sls_order_dt")
    return _filter_flagged_rows(
        sales,
        after_ship=order_dt > col("sls_ship_dt"),
        after_due=order_dt > col("sls_due_dt"),
    )


def find_inconsistent_amounts(sales: DataFrame) -> DataFrame:
    """Return the raw amount, quantity and price combinations that violate the amount rule."""
    counts = (
        _filter_inconsistent_amounts(sales)
        .groupBy(*SALES_AMOUNTS)
        .agg(count("*").alias("row_count"))
    )
    return counts.orderBy(*SALES_AMOUNTS)


def preview_sales_repairs(sales: DataFrame) -> DataFrame:
    """Return invalid order lines before and after repair, flagging those that become consistent.

    Rows are sorted by repaired amount, raw quantity and repaired price to group similar cases.
    """
    parsed_amounts = [whole_number(name) for name in SALES_AMOUNTS]
    repaired = _filter_inconsistent_amounts(sales).select(
        "sls_ord_num",
        "sls_prd_key",
        col("sls_sales").alias("old_sls_sales"),
        "sls_quantity",
        col("sls_price").alias("old_sls_price"),
        repaired_sales(*parsed_amounts).alias("sls_sales"),
        repaired_price(*parsed_amounts).alias("sls_price"),
    )
    is_consistent = amounts_are_consistent(
        col("sls_sales"), whole_number("sls_quantity"), col("sls_price")
    )
    return repaired.withColumn("consistent", is_consistent).orderBy(*SALES_AMOUNTS)


def find_implausible_birthdates(
    demographics: DataFrame, today: date, earliest: date = EARLIEST_PLAUSIBLE_BIRTHDATE
) -> DataFrame:
    """Return ERP records whose birthdate is unparseable, before ``earliest`` or after ``today``."""
    birthdate = iso_date("bdate")
    reason = (
        when(isnotnull("bdate") & isnull(birthdate), "unreadable")
        .when(birthdate < lit(earliest), "too_old")
        .when(birthdate > lit(today), "future")
    )
    return demographics.withColumn("reason", reason).filter(isnotnull("reason"))


def find_erp_orphans(
    raw: Mapping[str, DataFrame], customers: DataFrame, nulls_could_match: bool = True
) -> DataFrame:
    """Return ERP records whose customer number is not in the cleansed ``customers``.

    By default, nulls follow SQL ``NOT IN`` semantics: if any customer has a null number, no record
    is reported as an orphan. With ``nulls_could_match=False``, nulls never match, as in the joins
    that build the dimension.
    """
    cleaned_keys = {
        DEMOGRAPHICS: codes.demographic_customer_number("cid"),
        LOCATIONS: codes.location_customer_number("cid"),
    }
    erp_records = union_all(
        with_table_name(
            table, raw[table].select("cid", key).toDF("original_cid", "cleaned_cid")
        )
        for table, key in cleaned_keys.items()
    )
    crm_keys = materialize(customers.select(trim("cst_key").alias("number")))
    if nulls_could_match:
        # Spark would broadcast every key for NOT IN, so emulate its null handling with two counts.
        row_count, non_null_count = crm_keys.select(count("*"), count("number")).first()
        if non_null_count < row_count:
            return erp_records.filter(lit(False))
        if row_count:
            erp_records = erp_records.filter(isnotnull("cleaned_cid"))
    return lookup(erp_records, crm_keys, {"number": trim("cleaned_cid")}, "left_anti")


def find_key_case_mismatches(cleansed: Mapping[str, DataFrame]) -> DataFrame:
    """Return join keys that have no exact match but match ``known_key`` case-insensitively.

    These are the additional rows that a database with a case-insensitive collation would join.
    """

    def check_key(
        table: str, column: str, ref_table: str, ref_column: str
    ) -> DataFrame:
        ref_keys = cleansed[ref_table].select(trim(ref_column).alias("key")).dropna()
        ref_keys = materialize(ref_keys.distinct())
        lowercase_keys = ref_keys.groupBy(lower("key").alias("folded")).agg(
            F.min("key").alias("known_key")
        )
        unmatched = (
            cleansed[table]
            .groupBy(trim(column).alias("key"))
            .agg(count("*").alias("row_count"))
            .join(ref_keys, "key", "left_anti")
        )
        mismatches = unmatched.join(lowercase_keys, lower("key") == col("folded"))
        ref_name = lit(ref_table).alias("sought_in")
        return with_table_name(
            table, mismatches.select("key", ref_name, "known_key", "row_count")
        )

    spark = cleansed[SALES].sparkSession
    return union_all(
        run_in_parallel(spark, (partial(check_key, *fk) for fk in _TEXT_JOIN_KEYS))
    )


def find_retired_active_products(
    versions: DataFrame, sales: DataFrame, today: date
) -> DataFrame:
    """Return products whose latest raw version ended by ``today``, and count their later sales.

    Cleansing derives end dates from the next version, so the warehouse shows these as current.
    """
    parsed = versions.filter(isnotnull("prd_key")).select(
        "prd_key",
        "prd_id",
        iso_date("prd_start_dt").alias("start_date"),
        iso_date("prd_end_dt").alias("source_end_date"),
    )
    retired = materialize(
        get_latest_per_key(
            parsed, ["prd_key"], ["start_date", "prd_id", "source_end_date"]
        )
        .filter(col("source_end_date") <= lit(today))
        .withColumn("number", trim(codes.product_number("prd_key")))
    )
    join_keys = ["number", "source_end_date"]
    lines = sales.select(trim("sls_prd_key").alias("number"), "sls_order_dt")
    after_end = col("sls_order_dt") > col("source_end_date")
    later_sales = lookup(
        lines, retired.select(*join_keys).distinct(), "number", "inner", after_end
    )
    with_counts = lookup(
        retired, materialize(later_sales.groupBy(*join_keys).count()), join_keys
    )
    return with_counts.select(
        *parsed.columns, zeroifnull("count").alias("lines_after_end")
    )


def find_inconsistent_orders(sales: DataFrame) -> DataFrame:
    """Return orders whose cleansed lines have more than one customer or order date.

    Reports count such an order under each of its customers and months.
    """
    orders = (
        sales.filter(isnotnull("sls_ord_num"))
        .groupBy(col("sls_ord_num").alias("order_number"))
        .agg(
            count("*").alias("line_count"),
            F.min("sls_cust_id").alias("lowest_customer_id"),
            F.max("sls_cust_id").alias("highest_customer_id"),
            F.min("sls_order_dt").alias("first_date"),
            F.max("sls_order_dt").alias("last_date"),
        )
    )
    return _filter_flagged_rows(
        orders,
        several_customers=col("lowest_customer_id") != col("highest_customer_id"),
        several_dates=col("first_date") != col("last_date"),
    )


def find_period_gaps_and_overlaps(versions: DataFrame) -> DataFrame:
    """Return raw product versions whose end date isn't the day before the next version starts.

    ``gap_days`` counts the days that no version covers, and is negative for an overlap. Cleansing
    overrides these end dates, so the result shows what needs correcting in the source.
    """
    parsed = versions.select(
        "prd_key",
        "prd_id",
        iso_date("prd_start_dt").alias("start_date"),
        iso_date("prd_end_dt").alias("source_end_date"),
    )
    join_keys = ["prd_key", "start_date"]
    # One row per product and start date, so window partition size is bounded by the date range.
    next_start = lead("start_date").over(
        Window.partitionBy("prd_key").orderBy("start_date")
    )
    starts = (
        parsed.select(*join_keys)
        .dropna()
        .distinct()
        .withColumn("next_start_date", next_start)
    )
    return (
        lookup(parsed, materialize(starts.dropna()), join_keys, "inner")
        .withColumn("gap_days", datediff("next_start_date", "source_end_date") - 1)
        .filter(col("gap_days") != 0)
    )


def _filter_inconsistent_amounts(sales: DataFrame) -> DataFrame:
    return sales.filter(~amounts_are_consistent(*map(whole_number, SALES_AMOUNTS)))


def _filter_flagged_rows(df: DataFrame, **conditions: Column) -> DataFrame:
    flagged = df.withColumns(
        {name: holds(condition) for name, condition in conditions.items()}
    )
    return flagged.filter(" OR ".join(conditions))
