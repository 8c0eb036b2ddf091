-- The activity of each first-purchase month's customers in every later month.
WITH lines AS (
    SELECT *, date_trunc('month', min(sls_order_dt) OVER (PARTITION BY sls_cust_id)) AS cohort
    FROM silver_sales
    WHERE sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL
), sizes AS (
    SELECT cohort, count(DISTINCT sls_cust_id) AS cohort_size FROM lines GROUP BY ALL
)
SELECT strftime(cohort, '%Y-%m') AS cohort_month,
       date_diff('month', cohort, sls_order_dt)::INTEGER AS months_since,
       count(DISTINCT sls_cust_id) AS active_customers, cohort_size,
       active_customers / cohort_size AS retention, coalesce(sum(sls_sales), 0)::BIGINT AS revenue
FROM lines JOIN sizes USING (cohort)
GROUP BY 1, 2, cohort_size
