-- Revenue per category, over the lines that have a product.
SELECT category, sum(sales_amount)::BIGINT AS total_revenue
FROM sales_wide
WHERE product_key IS NOT NULL
GROUP BY ALL
