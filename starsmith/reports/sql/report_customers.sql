-- Each customer's age, buying behaviour and segment on 2026-06-30.
SELECT customer_key, customer_id, country, age,
       count(DISTINCT order_number) AS order_count, count(DISTINCT product_key) AS product_count,
       coalesce(sum(sales_amount), 0)::BIGINT AS revenue,
       coalesce(sum(quantity), 0)::BIGINT AS units,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       (DATE '2026-06-30' - last_order_date)::INTEGER AS recency_days,
       revenue / nullif(order_count, 0) AS avg_order_value,
       CASE order_count WHEN 0 THEN 'none' WHEN 1 THEN 'one_time' ELSE 'repeat' END AS segment
FROM customer_ages LEFT JOIN fact_sales USING (customer_key)
GROUP BY customer_key, customer_id, country, age
