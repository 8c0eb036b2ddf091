-- Each month's trade against the month and the year before.
WITH months AS (
    SELECT date_trunc('month', order_date) AS first_day,
           count(DISTINCT order_number) AS order_count,
           count(DISTINCT customer_key) AS customer_count,
           coalesce(sum(sales_amount), 0)::BIGINT AS revenue,
           coalesce(sum(quantity), 0)::BIGINT AS units, avg(price) AS avg_price
    FROM fact_sales
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
SELECT strftime(m.first_day, '%Y-%m') AS month, m.* EXCLUDE (first_day),
       (sum(m.revenue) OVER (PARTITION BY year(m.first_day) ORDER BY m.first_day))::BIGINT
           AS revenue_ytd,
       (m.revenue - a.revenue) / nullif(a.revenue, 0) AS month_growth,
       (m.revenue - b.revenue) / nullif(b.revenue, 0) AS year_growth
FROM months m
LEFT JOIN months a ON a.first_day = m.first_day - INTERVAL 1 MONTH
LEFT JOIN months b ON b.first_day = m.first_day - INTERVAL 1 YEAR
