-- The number of findings of each check of the raw and cleansed layers.
SELECT *, findings = 0 AS passed
FROM (
    SELECT 'check_duplicate_ids' AS check_name, count(*) AS findings FROM check_duplicate_ids
    UNION ALL SELECT 'check_padded_text', count(*) FROM check_padded_text
    UNION ALL SELECT 'check_product_rules', count(*) FROM check_product_rules
    UNION ALL SELECT 'check_sales_dates', count(*) FROM check_sales_dates
    UNION ALL SELECT 'check_sales_date_order', count(*) FROM check_sales_date_order
    UNION ALL SELECT 'check_sales_amounts', count(*) FROM check_sales_amounts
    UNION ALL SELECT 'check_birthdates', count(*) FROM check_birthdates
    UNION ALL SELECT 'check_erp_orphans', count(*) FROM check_erp_orphans
    UNION ALL SELECT 'silver_customer_duplicates', count(*) - count(DISTINCT cst_id)
              FROM silver_customers
)
