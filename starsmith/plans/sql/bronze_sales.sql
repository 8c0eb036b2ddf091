-- The raw order lines as loaded from a delivery.
SELECT f[1] AS sls_ord_num, f[2] AS sls_prd_key, f[3] AS sls_cust_id,
       f[4] AS sls_order_dt, f[5] AS sls_ship_dt, f[6] AS sls_due_dt,
       f[7] AS sls_sales, f[8] AS sls_quantity, f[9] AS sls_price
FROM judged_lines
WHERE feed = 'crm_sales_details' AND is_loaded
