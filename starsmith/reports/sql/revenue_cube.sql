-- Revenue, units and orders for every subset of product line, category and country.
SELECT grouping(product_line) = 0 AS by_line, grouping(category) = 0 AS by_category,
       grouping(country) = 0 AS by_country, product_line, category, country,
       sum(sales_amount)::BIGINT AS revenue, sum(quantity)::BIGINT AS units,
       count(DISTINCT order_number) AS order_count
FROM sales_wide
GROUP BY CUBE (product_line, category, country)
HAVING count(*) > 0
