-- Revenue per product line, over the lines that have a product.
SELECT product_line, sum(sales_amount)::BIGINT AS total_revenue
FROM sales_wide
WHERE product_key IS NOT NULL
GROUP BY ALL
