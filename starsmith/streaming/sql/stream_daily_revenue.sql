-- Lines, revenue and units per order date and product line.
SELECT sls_order_dt AS order_date, product_line, count(*) AS line_count,
       coalesce(sum(sls_sales), 0)::BIGINT AS revenue,
       coalesce(sum(sls_quantity), 0)::BIGINT AS units
FROM silver_sales LEFT JOIN dim_products ON trim(product_number, ' ') = trim(sls_prd_key, ' ')
GROUP BY ALL
