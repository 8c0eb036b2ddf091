-- The three products with the most revenue in each country and category.
SELECT country, category,
       (row_number() OVER (PARTITION BY country, category
                           ORDER BY sum(sales_amount) DESC, product_key))::INTEGER AS position,
       product_key, product_number, sum(sales_amount)::BIGINT AS revenue
FROM sales_wide
WHERE product_key IS NOT NULL AND customer_key IS NOT NULL AND sales_amount IS NOT NULL
GROUP BY country, category, product_key, product_number
QUALIFY position <= 3
