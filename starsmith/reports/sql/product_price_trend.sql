-- Each product's price per unit by month, against the last month in which it sold.
SELECT *, lag(month) OVER months AS previous_month,
       avg_price / lag(avg_price) OVER months AS price_ratio
FROM (
    SELECT trim(sls_prd_key, ' ') AS product_number, strftime(sls_order_dt, '%Y-%m') AS month,
           sum(sls_quantity)::BIGINT AS units,
           sum(sls_price::BIGINT * sls_quantity) / units AS avg_price,
           min(sls_price) AS min_price, max(sls_price) AS max_price
    FROM silver_sales
    WHERE sls_prd_key IS NOT NULL AND sls_order_dt IS NOT NULL
      AND sls_price > 0 AND sls_quantity > 0
    GROUP BY 1, 2
)
WINDOW months AS (PARTITION BY product_number ORDER BY month)
