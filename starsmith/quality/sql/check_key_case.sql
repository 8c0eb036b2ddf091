-- Keys that have no exact match where they are sought, but one that differs only in case.
WITH quoted(table_name, key, sought_in) AS (
    SELECT 'crm_sales_details', trim(sls_prd_key, ' '), 'crm_prd_info' FROM silver_sales
    UNION ALL SELECT 'crm_prd_info', trim(cat_id, ' '), 'erp_px_cat_g1v2' FROM silver_products
    UNION ALL SELECT 'crm_cust_info', trim(cst_key, ' '), 'erp_cust_az12' FROM silver_customers
    UNION ALL SELECT 'crm_cust_info', trim(cst_key, ' '), 'erp_loc_a101' FROM silver_customers
), known(sought_in, known_key) AS (
    SELECT 'crm_prd_info', trim(prd_key, ' ') FROM silver_products
    UNION SELECT 'erp_px_cat_g1v2', trim(id, ' ') FROM silver_categories
    UNION SELECT 'erp_cust_az12', trim(cid, ' ') FROM silver_demographics
    UNION SELECT 'erp_loc_a101', trim(cid, ' ') FROM silver_locations
), counted AS (
    SELECT *, count(*) AS row_count FROM quoted GROUP BY ALL
)
SELECT table_name, key, q.sought_in, min(known_key) AS known_key, row_count
FROM counted q
JOIN known k ON k.sought_in = q.sought_in AND lower(key) = lower(known_key)
GROUP BY table_name, key, q.sought_in, row_count
HAVING NOT bool_or(key = k.known_key)
