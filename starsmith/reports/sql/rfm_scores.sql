-- Each buyer's recency, frequency and spend on 2026-06-30, scored by the share who do worse.
WITH buyers AS (
    SELECT sls_cust_id AS customer_id,
           (DATE '2026-06-30' - max(sls_order_dt))::INTEGER AS recency_days,
           count(DISTINCT sls_ord_num) AS order_count,
           coalesce(sum(sls_sales), 0)::BIGINT AS revenue
    FROM silver_sales
    WHERE sls_cust_id IS NOT NULL AND sls_order_dt <= DATE '2026-06-30'
    GROUP BY ALL
)
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INT AS m_score
FROM buyers
