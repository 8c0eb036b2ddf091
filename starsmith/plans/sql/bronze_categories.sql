-- The raw ERP categories as loaded from a delivery.
SELECT f[1] AS id, f[2] AS cat, f[3] AS subcat, f[4] AS maintenance
FROM judged_lines
WHERE feed = 'erp_px_cat_g1v2' AND is_loaded
