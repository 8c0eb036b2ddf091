-- Orders whose lines have different customers or different order dates.
SELECT sls_ord_num AS order_number, count(*) AS line_count,
       min(sls_cust_id) AS lowest_customer_id, max(sls_cust_id) AS highest_customer_id,
       min(sls_order_dt) AS first_date, max(sls_order_dt) AS last_date,
       count(DISTINCT sls_cust_id) > 1 AS several_customers,
       count(DISTINCT sls_order_dt) > 1 AS several_dates
FROM silver_sales
WHERE sls_ord_num IS NOT NULL
GROUP BY sls_ord_num
HAVING several_customers OR several_dates
