-- What became of the lines of each delivered file.
SELECT feed, file_name,
       CASE WHEN count(reason) > 10 THEN 'refused' ELSE 'loaded' END AS status,
       count(line_no) AS data_lines,
       count(reason) AS bad_lines,
       count(*) FILTER (is_loaded) AS rows_loaded
FROM (SELECT DISTINCT feed, file_name FROM extract_lines)
LEFT JOIN judged_lines USING (feed, file_name)
WHERE feed IN ('crm_cust_info', 'crm_prd_info', 'crm_sales_details',
               'erp_cust_az12', 'erp_loc_a101', 'erp_px_cat_g1v2')
GROUP BY feed, file_name
