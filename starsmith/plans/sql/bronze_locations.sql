-- The raw ERP locations as loaded from a delivery.
SELECT f[1] AS cid, f[2] AS cntry
FROM judged_lines
WHERE feed = 'erp_loc_a101' AND is_loaded
