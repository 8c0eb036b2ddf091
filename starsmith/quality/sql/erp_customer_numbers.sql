-- The customer number of every ERP record, as received and in the CRM's form.
SELECT 'erp_cust_az12' AS table_name, cid AS original_cid,
       if(upper(cid[:3]) = 'NAS', cid[4:], cid) AS cleaned_cid
FROM erp_cust_az12
UNION ALL
SELECT 'erp_loc_a101', cid, replace(cid, '-', '') FROM erp_loc_a101
