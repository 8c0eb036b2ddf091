-- Every cell of the six raw tables, as text.
WITH cells AS (
    SELECT 'crm_cust_info' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM crm_cust_info)
    UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'crm_prd_info', * FROM (SELECT COLUMNS(*)::VARCHAR FROM crm_prd_info)
    UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'crm_sales_details', * FROM crm_sales_details
    UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'erp_cust_az12', * FROM erp_cust_az12
    UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'erp_loc_a101', * FROM erp_loc_a101
    UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'erp_px_cat_g1v2', * FROM erp_px_cat_g1v2
    UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, raw_value, count(*) AS row_count
FROM cells
GROUP BY ALL
