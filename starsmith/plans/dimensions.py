"""The customer and product dimensions, built from the cleansed tables.

Business keys are trimmed before comparison, and lowercased if ``ignore_case`` is set. Unmatched
rows are kept, and duplicate keys in a source fan out the matching rows; the data quality checks
report both cases.
"""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull

from starsmith.functions.codes import coalesce_known, normalize_join_key
from starsmith.functions.parsing import iso_date
from starsmith.operators.lookup import LookupTable, lookup
from starsmith.operators.ordering import add_row_number
from starsmith.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    DIM_CUSTOMERS,
    DIM_PRODUCTS,
    GOLD,
    LOCATIONS,
    PRODUCTS,
    TEXT,
)
from starsmith.session import run_in_parallel


def describe_customers(
    cleansed: Mapping[str, DataFrame], ignore_case: bool = False
) -> DataFrame:
    """Enrich CRM customers with ERP demographics and locations. The CRM gender takes precedence."""

    def to_lookup(source: str, *columns: str) -> LookupTable:
        df = cleansed[source].select(
            normalize_join_key("cid", ignore_case).alias("cid"), *columns
        )
        return LookupTable(df, {"cid": normalize_join_key("cst_key", ignore_case)})

    customers_df = cleansed[CUSTOMERS]
    demographics, locations = run_in_parallel(
        customers_df.sparkSession,
        [
            partial(to_lookup, DEMOGRAPHICS, "bdate", "gen"),
            partial(to_lookup, LOCATIONS, "cntry"),
        ],
    )
    return locations.join(
        demographics.join(customers_df), keys_like=customers_df
    ).select(
        col("cst_id").alias("customer_id"),
        col("cst_key").alias("customer_number"),
        col("cst_firstname").alias("first_name"),
        col("cst_lastname").alias("last_name"),
        col("cntry").alias("country"),
        col("cst_marital_status").alias("marital_status"),
        col("bdate").alias("birthdate"),
        coalesce_known("cst_gndr", "gen").alias("gender"),
        iso_date("cst_create_date").alias("create_date"),
    )


def describe_products(
    cleansed: Mapping[str, DataFrame], ignore_case: bool = False
) -> DataFrame:
    """Enrich the current version of each product with its ERP category."""
    current_df = cleansed[PRODUCTS].filter(isnull("prd_end_dt"))
    category_df = cleansed[CATEGORIES].select(
        normalize_join_key("id", ignore_case).alias("id"),
        "cat",
        "subcat",
        "maintenance",
    )
    return lookup(
        current_df, category_df, {"id": normalize_join_key("cat_id", ignore_case)}
    ).select(
        col("prd_id").alias("product_id"),
        col("prd_key").alias("product_number"),
        col("prd_nm").alias("product_name"),
        col("cat_id").alias("category_id"),
        col("cat").alias("category"),
        col("subcat").alias("sub_category"),
        "maintenance",
        col("prd_cost").alias("product_cost"),
        col("prd_line").alias("product_line"),
        col("prd_start_dt").alias("start_date"),
    )


@dataclass(frozen=True)
class Dimension:
    """Defines how a dimension is built, assigned surrogate keys and joined to order lines.

    An order line matches the dimension rows whose ``business_key`` equals its ``sales_key``.
    """

    name: str
    key: str
    sources: tuple[str, ...]
    describe: Callable[..., DataFrame]
    key_order: tuple[str, ...]
    business_key: str
    sales_key: str

    def build(
        self, cleansed: Mapping[str, DataFrame], ignore_case: bool = False
    ) -> DataFrame:
        """Build the dimension. Surrogate keys start at 1 and depend only on the row values."""
        df = self.describe(cleansed, ignore_case)
        tiebreakers = [name for name in df.columns if name not in self.key_order]
        return add_row_number(df, [*self.key_order, *tiebreakers], self.key)

    def comparable(self, key: str, ignore_case: bool = False) -> Column:
        """Return the business key or sales key, normalized for joining."""
        is_string = GOLD[self.name][self.business_key].dataType == TEXT
        return normalize_join_key(key, ignore_case) if is_string else col(key)

    def columns_among(self, columns: Iterable[str]) -> list[str]:
        """Return the subset of ``columns`` present in this dimension's schema."""
        return [name for name in columns if name in GOLD[self.name].names]


CUSTOMER = Dimension(
    name=DIM_CUSTOMERS,
    key="customer_key",
    sources=(CUSTOMERS, DEMOGRAPHICS, LOCATIONS),
    describe=describe_customers,
    key_order=("customer_id", "country", "birthdate", "gender"),
    business_key="customer_id",
    sales_key="sls_cust_id",
)
PRODUCT = Dimension(
    name=DIM_PRODUCTS,
    key="product_key",
    sources=(PRODUCTS, CATEGORIES),
    describe=describe_products,
    key_order=("start_date", "product_number", "product_id"),
    business_key="product_number",
    sales_key="sls_prd_key",
)
DIMENSIONS = (PRODUCT, CUSTOMER)
