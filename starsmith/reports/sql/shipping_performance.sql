-- Lines shipped and shipped late, and the days that shipping took, per country and month.
SELECT country, order_month, count(*) AS line_count, count(days) AS shipped_lines,
       count(days) FILTER (shipping_date > due_date) AS late_lines, avg(days) AS avg_days,
       list(days ORDER BY days NULLS LAST)[(count(days) + 1) // 2] AS median_days,
       list(days ORDER BY days NULLS LAST)[(19 * count(days) + 19) // 20] AS p95_days
FROM (
    SELECT *, if(shipping_date >= order_date, shipping_date - order_date, NULL)::INTEGER AS days
    FROM sales_wide
    WHERE order_date IS NOT NULL
)
GROUP BY country, order_month
