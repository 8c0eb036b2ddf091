-- The control totals of a star built from scratch over the raw rows that all changes result in.
SELECT *
FROM load_gold(
    crm_cust_info := all_customer_records,
    crm_prd_info := merged_product_records,
    crm_sales_details := merged_sales_records
)
