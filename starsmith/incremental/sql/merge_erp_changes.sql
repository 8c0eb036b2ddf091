-- Each ERP table is cleansed from scratch from the raw rows of each key's latest delivery.
WITH demographics AS (
    SELECT *, trim(if(upper(cid[:3]) = 'NAS', cid[4:], cid), ' ') AS key FROM (
        SELECT *, NULL::DATE AS extract_date FROM erp_cust_az12
        UNION ALL SELECT DISTINCT * FROM erp_cust_delta WHERE cid IS NOT NULL
    )
    QUALIFY extract_date IS NOT DISTINCT FROM max(extract_date) OVER (PARTITION BY key)
), locations AS (
    SELECT *, trim(replace(cid, '-', ''), ' ') AS key FROM (
        SELECT *, NULL::DATE AS extract_date FROM erp_loc_a101
        UNION ALL SELECT DISTINCT * FROM erp_loc_delta WHERE cid IS NOT NULL
    )
    QUALIFY extract_date IS NOT DISTINCT FROM max(extract_date) OVER (PARTITION BY key)
), categories AS (
    SELECT *, trim(id, ' ') AS key FROM (
        SELECT *, NULL::DATE AS extract_date FROM erp_px_cat_g1v2
        UNION ALL SELECT DISTINCT * FROM erp_cat_delta WHERE id IS NOT NULL
    )
    QUALIFY extract_date IS NOT DISTINCT FROM max(extract_date) OVER (PARTITION BY key)
)
SELECT table_name, cid, bdate, gen, cntry, id, cat, subcat, maintenance, extract_date FROM (
    SELECT 'erp_cust_az12' AS table_name, * FROM silver_demographics(erp_cust_az12 := demographics)
    UNION ALL BY NAME
    SELECT 'erp_loc_a101' AS table_name, * FROM silver_locations(erp_loc_a101 := locations)
    UNION ALL BY NAME
    SELECT 'erp_px_cat_g1v2' AS table_name, * FROM categories
)
