-- Each customer's runs of order dates that lie at most 30 days apart.
WITH gaps AS (
    SELECT *,
           sls_order_dt - lag(sls_order_dt) OVER (PARTITION BY sls_cust_id ORDER BY sls_order_dt)
               AS gap
    FROM silver_sales
    WHERE sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL
), numbered AS (
    SELECT *,
           count(*) FILTER (gap > 30) OVER (PARTITION BY sls_cust_id ORDER BY sls_order_dt) AS spell
    FROM gaps
)
SELECT sls_cust_id AS customer_id, min(sls_order_dt) AS first_date, max(sls_order_dt) AS last_date,
       count(*) AS line_count, coalesce(sum(sls_sales), 0)::BIGINT AS revenue
FROM numbered
GROUP BY sls_cust_id, spell
