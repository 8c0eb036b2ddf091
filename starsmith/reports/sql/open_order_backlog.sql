-- Every line is listed under each day of the period on which it is open.
WITH days AS (
    SELECT CAST(range AS DATE) AS day
    FROM range(DATE '2022-01-01', DATE '2026-06-01', INTERVAL 1 DAY)
), open AS (
    SELECT category, day, order_number, sales_amount, day > due_date AS is_overdue
    FROM sales_wide
    JOIN days ON order_date <= day AND day < coalesce(shipping_date, DATE '2026-06-01')
)
SELECT listed.category, days.day, count(open.day) AS open_lines,
       count(DISTINCT order_number) AS open_orders,
       CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS open_amount,
       count(*) FILTER (is_overdue) AS overdue_lines,
       CAST(coalesce(sum(sales_amount) FILTER (is_overdue), 0) AS BIGINT) AS overdue_amount
FROM (SELECT DISTINCT category FROM sales_wide WHERE order_date IS NOT NULL) listed
CROSS JOIN days
LEFT JOIN open ON open.category IS NOT DISTINCT FROM listed.category AND open.day = days.day
GROUP BY ALL
