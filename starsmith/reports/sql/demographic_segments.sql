-- Customers, buyers and revenue by country, gender, marital status and decade of age.
SELECT country, gender, marital_status, age // 10 * 10 AS age_band,
       count(DISTINCT c.customer_key) AS customer_count,
       count(DISTINCT f.customer_key) AS buyer_count,
       coalesce(sum(sales_amount), 0)::BIGINT AS revenue,
       revenue / nullif(buyer_count, 0) AS revenue_per_buyer
FROM customer_ages c LEFT JOIN fact_sales f ON f.customer_key = c.customer_key
GROUP BY 1, 2, 3, 4
