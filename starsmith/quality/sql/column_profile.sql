-- Missing values, variety, length and the commonest value of each raw column.
WITH listed AS (
    SELECT 'crm_cust_info' AS table_name, column_name FROM (DESCRIBE crm_cust_info)
    UNION ALL SELECT 'crm_prd_info', column_name FROM (DESCRIBE crm_prd_info)
    UNION ALL SELECT 'crm_sales_details', column_name FROM (DESCRIBE crm_sales_details)
    UNION ALL SELECT 'erp_cust_az12', column_name FROM (DESCRIBE erp_cust_az12)
    UNION ALL SELECT 'erp_loc_a101', column_name FROM (DESCRIBE erp_loc_a101)
    UNION ALL SELECT 'erp_px_cat_g1v2', column_name FROM (DESCRIBE erp_px_cat_g1v2)
)
SELECT table_name, column_name, coalesce(sum(v.row_count), 0)::BIGINT AS row_count,
       coalesce(sum(v.row_count) FILTER (raw_value IS NULL), 0)::BIGINT AS null_count,
       coalesce(sum(v.row_count) FILTER (trim(raw_value, ' ') = ''), 0)::BIGINT AS blank_count,
       count(raw_value) AS distinct_count,
       max(length(raw_value))::INTEGER AS max_length,
       first(raw_value ORDER BY v.row_count DESC, raw_value) FILTER (raw_value IS NOT NULL)
           AS top_value,
       coalesce(max(v.row_count) FILTER (raw_value IS NOT NULL), 0) AS top_count
FROM listed LEFT JOIN raw_values v USING (table_name, column_name)
GROUP BY table_name, column_name
