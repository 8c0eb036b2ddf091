-- The lines and the revenue of each surrogate key of the fact, beside its business key.
SELECT 'customer' AS dimension, customer_key AS surrogate_key,
       CAST(customer_id AS VARCHAR) AS business_key,
       count(*) AS line_count, CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS revenue
FROM sales_wide GROUP BY ALL
UNION ALL
SELECT 'product', product_key, product_number, count(*),
       CAST(coalesce(sum(sales_amount), 0) AS BIGINT)
FROM sales_wide GROUP BY ALL
