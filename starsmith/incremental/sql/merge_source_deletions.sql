-- Every raw row is reduced to its key, its night and its values. After a key's last deletion, one
-- customer record is left if any came, and otherwise the different rows of the latest night.
WITH received AS (
    SELECT 'crm_cust_info' AS feed, * FROM crm_cust_info
    UNION ALL BY NAME SELECT 'crm_cust_info' AS feed, * FROM crm_cust_delta
    UNION ALL BY NAME SELECT 'crm_prd_info' AS feed, * FROM crm_prd_info
    UNION ALL BY NAME SELECT 'crm_prd_info' AS feed, * FROM crm_prd_delta
    UNION ALL BY NAME SELECT 'crm_sales_details' AS feed, * FROM crm_sales_details
    UNION ALL BY NAME SELECT 'crm_sales_details' AS feed, * FROM crm_sales_delta
    UNION ALL BY NAME SELECT 'erp_cust_az12' AS feed, * FROM erp_cust_az12
    UNION ALL BY NAME SELECT 'erp_cust_az12' AS feed, * FROM erp_cust_delta
    UNION ALL BY NAME SELECT 'erp_loc_a101' AS feed, * FROM erp_loc_a101
    UNION ALL BY NAME SELECT 'erp_loc_a101' AS feed, * FROM erp_loc_delta
    UNION ALL BY NAME SELECT 'erp_px_cat_g1v2' AS feed, * FROM erp_px_cat_g1v2
    UNION ALL BY NAME SELECT 'erp_px_cat_g1v2' AS feed, * FROM erp_cat_delta
    UNION ALL BY NAME SELECT *, true AS deletes FROM source_deletions
), keyed AS (
    SELECT feed, extract_date, deletes IS NOT NULL AS deletes, received AS whole,
           CASE feed WHEN 'crm_cust_info' THEN CAST(cst_id AS VARCHAR)
                     WHEN 'crm_prd_info' THEN CAST(prd_id AS VARCHAR)
                     WHEN 'crm_sales_details'
                     THEN if(sls_prd_key IS NULL, NULL, trim(sls_ord_num, ' '))
                     WHEN 'erp_cust_az12' THEN trim(if(upper(cid[:3]) = 'NAS', cid[4:], cid), ' ')
                     WHEN 'erp_loc_a101' THEN trim(replace(cid, '-', ''), ' ')
                     WHEN 'erp_px_cat_g1v2' THEN trim(id, ' ') END AS record_key,
           if(feed = 'crm_sales_details', trim(sls_prd_key, ' '), NULL) AS product_number
    FROM received
), judged AS (
    SELECT *, max(extract_date) FILTER (deletes) OVER of_key AS deleted_on,
           max(extract_date) OVER of_key AS last_night
    FROM keyed WHERE record_key IS NOT NULL
    WINDOW of_key AS (PARTITION BY feed, record_key, product_number)
)
SELECT feed, record_key, product_number, deleted_on,
       count(*) FILTER (NOT deletes AND coalesce(extract_date <= deleted_on, true)) AS rows_voided,
       least(count(DISTINCT whole) FILTER (extract_date = last_night AND last_night > deleted_on),
             if(feed = 'crm_cust_info', 1, NULL)) AS rows_left
FROM judged WHERE deleted_on IS NOT NULL
GROUP BY feed, record_key, product_number, deleted_on
