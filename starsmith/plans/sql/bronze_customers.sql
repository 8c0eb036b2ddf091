-- The raw customer table as loaded from a delivery.
SELECT $bigint(f[1]) AS cst_id, f[2] AS cst_key, f[3] AS cst_firstname, f[4] AS cst_lastname,
       f[5] AS cst_marital_status, f[6] AS cst_gndr, f[7] AS cst_create_date
FROM judged_lines
WHERE feed = 'crm_cust_info' AND is_loaded
