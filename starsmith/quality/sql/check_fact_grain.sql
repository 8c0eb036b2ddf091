-- Products that one order has on several fact rows.
SELECT order_number, product_key, count(*) AS row_count, count(DISTINCT f) AS distinct_rows,
       sum(sales_amount)::BIGINT AS revenue
FROM fact_sales f
WHERE order_number IS NOT NULL AND product_key IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
