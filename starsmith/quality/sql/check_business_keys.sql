-- Business keys that a dimension repeats, and the order lines that quote them.
WITH held AS (
    SELECT 'dim_customers' AS dimension, customer_id::VARCHAR AS business_key FROM dim_customers
    UNION ALL SELECT 'dim_products', trim(product_number, ' ') FROM dim_products
), quoted AS (
    SELECT 'dim_customers' AS dimension, sls_cust_id::VARCHAR AS business_key FROM silver_sales
    UNION ALL SELECT 'dim_products', trim(sls_prd_key, ' ') FROM silver_sales
)
SELECT dimension, business_key, count(*) AS dimension_rows,
       (SELECT count(*) FROM quoted q
        WHERE q.dimension = h.dimension AND q.business_key = h.business_key) AS sales_lines
FROM held h
WHERE business_key IS NOT NULL
GROUP BY dimension, business_key
HAVING count(*) > 1
