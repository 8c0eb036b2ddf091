-- Every data line of a delivery with its fields and, if it is bad, the reason.
WITH feeds(feed, width) AS (
    VALUES ('crm_cust_info', 7), ('crm_prd_info', 7), ('crm_sales_details', 9),
           ('erp_cust_az12', 3), ('erp_loc_a101', 2), ('erp_px_cat_g1v2', 4)
), chomped AS (
    SELECT feed, width, file_name, line_no, regexp_replace(line_text, '\r\z', '') AS line_text
    FROM extract_lines JOIN feeds USING (feed)
    WHERE line_no <> 1
), judged AS (
    SELECT *,
           [nullif(field, '') FOR field IN string_split(line_text, ',')] AS f,
           CASE WHEN len(f) <> width THEN 'field_count'
                WHEN feed IN ('crm_cust_info', 'crm_prd_info')
                     AND f[1] IS NOT NULL AND $bigint(f[1]) IS NULL THEN 'bad_id'
                WHEN regexp_matches(line_text, '[^,]{51}') THEN 'too_long' END AS reason
    FROM chomped
)
SELECT *, reason IS NULL AND count(reason) OVER (PARTITION BY feed, file_name) <= 10 AS is_loaded
FROM judged
