-- The merged order lines, cleansed from scratch, with the night that delivered each.
SELECT sls_ord_num, sls_prd_key, customer_id AS sls_cust_id,
       ordered AS sls_order_dt, shipped AS sls_ship_dt, due AS sls_due_dt,
       amount AS sls_sales, CAST(q AS INTEGER) AS sls_quantity, unit_price AS sls_price,
       extract_date
FROM judged_sales(crm_sales_details := merged_sales_records)
