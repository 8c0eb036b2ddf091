-- Revenue per country, over the lines that have a customer.
SELECT country, sum(sales_amount)::BIGINT AS total_revenue
FROM sales_wide
WHERE customer_key IS NOT NULL
GROUP BY ALL
