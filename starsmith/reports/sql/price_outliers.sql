-- Order lines priced above three times, or below a third of, their product's median.
SELECT sls_ord_num AS order_number, trim(sls_prd_key, ' ') AS product_number,
       sls_order_dt AS order_date, sls_price AS price,
       median(sls_price::DOUBLE) OVER (PARTITION BY product_number) AS median_price
FROM silver_sales
WHERE sls_prd_key IS NOT NULL AND sls_price > 0
QUALIFY price > 3 * median_price OR 3 * price::BIGINT < median_price
