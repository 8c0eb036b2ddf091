-- The ten names, each within a country, that have spent most.
SELECT first_name, last_name, country, sum(sales_amount)::BIGINT AS lifetime_value
FROM fact_sales JOIN dim_customers USING (customer_key)
GROUP BY ALL
ORDER BY 4 DESC NULLS LAST, 1 NULLS FIRST, 2 NULLS FIRST, 3 NULLS FIRST
LIMIT 10
