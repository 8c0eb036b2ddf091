-- Order lines whose raw order date sorts after their ship or due date.
SELECT *, coalesce(sls_order_dt > sls_ship_dt, false) AS after_ship,
       coalesce(sls_order_dt > sls_due_dt, false) AS after_due
FROM crm_sales_details
WHERE after_ship OR after_due
