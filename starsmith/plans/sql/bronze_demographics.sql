-- The raw ERP demographics as loaded from a delivery.
SELECT f[1] AS cid, f[2] AS bdate, f[3] AS gen
FROM judged_lines
WHERE feed = 'erp_cust_az12' AND is_loaded
