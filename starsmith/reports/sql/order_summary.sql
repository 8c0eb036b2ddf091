-- Orders with their place in their customer's sequence.
WITH rolled_up AS (
    SELECT sls_ord_num AS order_number, min(sls_cust_id) AS customer_id,
           min(sls_order_dt) AS order_date, count(*) AS line_count,
           sum(sls_sales)::BIGINT AS revenue,
           if(bool_or(sls_ship_dt IS NULL), NULL, max(sls_ship_dt)) AS completed_date
    FROM silver_sales
    WHERE sls_ord_num IS NOT NULL
    GROUP BY ALL
)
SELECT *, row_number() OVER purchases AS order_seq,
       (order_date - lag(order_date) OVER purchases)::INTEGER AS days_since_previous
FROM rolled_up
WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
WINDOW purchases AS (PARTITION BY customer_id ORDER BY order_date, order_number)
UNION ALL
SELECT *, NULL, NULL FROM rolled_up WHERE customer_id IS NULL OR order_date IS NULL
