-- Each country's days, with the revenue and the buyers of the 28 days that end on each.
WITH dated AS (
    SELECT * FROM sales_wide WHERE order_date IS NOT NULL
), calendar AS (
    SELECT country,
           unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS day
    FROM dated
    GROUP BY country
), reach AS (
    SELECT country, order_date, customer_id, sales_amount,
           order_date + unnest(range(28))::INTEGER AS day
    FROM dated
)
SELECT c.country, c.day,
       coalesce(sum(sales_amount) FILTER (order_date = c.day), 0)::BIGINT AS revenue,
       coalesce(sum(sales_amount), 0)::BIGINT AS revenue_28d,
       count(DISTINCT customer_id) AS customers_28d
FROM calendar c LEFT JOIN reach r ON r.country IS NOT DISTINCT FROM c.country AND r.day = c.day
GROUP BY ALL
