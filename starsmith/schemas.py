"""Explicit schemas for every feed and warehouse table. Schema inference is never used."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DATE = DateType()

MAX_TEXT_LENGTH = 50

CUSTOMERS = "crm_cust_info"
PRODUCTS = "crm_prd_info"
SALES = "crm_sales_details"
DEMOGRAPHICS = "erp_cust_az12"
LOCATIONS = "erp_loc_a101"
CATEGORIES = "erp_px_cat_g1v2"

CUSTOMER_CHANGES = "crm_cust_delta"
PRODUCT_CHANGES = "crm_prd_delta"
SALES_CHANGES = "crm_sales_delta"
CHANGE_FEEDS = {
    CUSTOMERS: CUSTOMER_CHANGES,
    PRODUCTS: PRODUCT_CHANGES,
    SALES: SALES_CHANGES,
    DEMOGRAPHICS: "erp_cust_delta",
    LOCATIONS: "erp_loc_delta",
    CATEGORIES: "erp_cat_delta",
}
CRM_SOURCES = (CUSTOMERS, PRODUCTS, SALES)
DELETIONS = "source_deletions"
MATCH_REVIEWS = "crm_match_reviews"

DELIVERY_LINES = "extract_lines"
REJECTS = "rejected_lines"
FILES = "delivered_files"

DIM_CUSTOMERS = "dim_customers"
DIM_PRODUCTS = "dim_products"
FACT_SALES = "fact_sales"


def _build_schema(*base_fields: StructField, **types: DataType) -> StructType:
    return StructType(
        [*base_fields, *(StructField(name, dtype) for name, dtype in types.items())]
    )


BRONZE = {
    CUSTOMERS: _build_schema(
        cst_id=BIGINT,
        cst_key=TEXT,
        cst_firstname=TEXT,
        cst_lastname=TEXT,
        cst_marital_status=TEXT,
        cst_gndr=TEXT,
        cst_create_date=TEXT,
    ),
    PRODUCTS: _build_schema(
        prd_id=BIGINT,
        prd_key=TEXT,
        prd_nm=TEXT,
        prd_cost=TEXT,
        prd_line=TEXT,
        prd_start_dt=TEXT,
        prd_end_dt=TEXT,
    ),
    SALES: _build_schema(
        sls_ord_num=TEXT,
        sls_prd_key=TEXT,
        sls_cust_id=TEXT,
        sls_order_dt=TEXT,
        sls_ship_dt=TEXT,
        sls_due_dt=TEXT,
        sls_sales=TEXT,
        sls_quantity=TEXT,
        sls_price=TEXT,
    ),
    DEMOGRAPHICS: _build_schema(cid=TEXT, bdate=TEXT, gen=TEXT),
    LOCATIONS: _build_schema(cid=TEXT, cntry=TEXT),
    CATEGORIES: _build_schema(id=TEXT, cat=TEXT, subcat=TEXT, maintenance=TEXT),
}

DELIVERY_AUDIT_SCHEMAS = {
    REJECTS: _build_schema(
        feed=TEXT,
        file_name=TEXT,
        line_no=BIGINT,
        reason=TEXT,
        field_count=INT,
        line_text=TEXT,
    ),
    FILES: _build_schema(
        feed=TEXT,
        file_name=TEXT,
        status=TEXT,
        data_lines=BIGINT,
        bad_lines=BIGINT,
        rows_loaded=BIGINT,
        file_uri=TEXT,
    ),
}

CLEANSED = {
    **BRONZE,
    PRODUCTS: _build_schema(
        prd_id=BIGINT,
        cat_id=TEXT,
        prd_key=TEXT,
        prd_nm=TEXT,
        prd_cost=INT,
        prd_line=TEXT,
        prd_start_dt=DATE,
        prd_end_dt=DATE,
    ),
    SALES: _build_schema(
        sls_ord_num=TEXT,
        sls_prd_key=TEXT,
        sls_cust_id=BIGINT,
        sls_order_dt=DATE,
        sls_ship_dt=DATE,
        sls_due_dt=DATE,
        sls_sales=INT,
        sls_quantity=INT,
        sls_price=INT,
    ),
    DEMOGRAPHICS: _build_schema(cid=TEXT, bdate=DATE, gen=TEXT),
}

SILVER = {
    name: _build_schema(*schema, dwh_create_date=TimestampType())
    for name, schema in CLEANSED.items()
}

GOLD = {
    DIM_CUSTOMERS: _build_schema(
        customer_key=BIGINT,
        customer_id=BIGINT,
        customer_number=TEXT,
        first_name=TEXT,
        last_name=TEXT,
        country=TEXT,
        marital_status=TEXT,
        birthdate=DATE,
        gender=TEXT,
        create_date=DATE,
    ),
    DIM_PRODUCTS: _build_schema(
        product_key=BIGINT,
        product_id=BIGINT,
        product_number=TEXT,
        product_name=TEXT,
        category_id=TEXT,
        category=TEXT,
        sub_category=TEXT,
        maintenance=TEXT,
        product_cost=INT,
        product_line=TEXT,
        start_date=DATE,
    ),
    FACT_SALES: _build_schema(
        order_number=TEXT,
        product_key=BIGINT,
        customer_key=BIGINT,
        order_date=DATE,
        shipping_date=DATE,
        due_date=DATE,
        sales_amount=INT,
        quantity=INT,
        price=INT,
    ),
}

INPUTS = {
    **BRONZE,
    **{
        feed: _build_schema(*BRONZE[name], extract_date=DATE)
        for name, feed in CHANGE_FEEDS.items()
    },
    DELIVERY_LINES: _build_schema(
        feed=TEXT, file_name=TEXT, line_no=BIGINT, line_text=TEXT
    ),
    DELETIONS: _build_schema(
        feed=TEXT,
        cst_id=BIGINT,
        prd_id=BIGINT,
        sls_ord_num=TEXT,
        sls_prd_key=TEXT,
        cid=TEXT,
        id=TEXT,
        extract_date=DATE,
    ),
    MATCH_REVIEWS: _build_schema(
        cst_id_a=BIGINT, cst_id_b=BIGINT, same_person=BooleanType(), reviewed_on=DATE
    ),
}
