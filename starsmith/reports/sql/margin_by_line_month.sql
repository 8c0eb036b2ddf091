-- Gross margin per product line and month, over the lines whose amount and cost are known.
SELECT prd_line AS product_line, strftime(sls_order_dt, '%Y-%m') AS month,
       count(*) AS line_count, count(*) FILTER (is_costed) AS costed_lines,
       coalesce(sum(sls_sales) FILTER (is_costed), 0)::BIGINT AS revenue,
       coalesce(sum(sls_quantity::BIGINT * prd_cost) FILTER (is_costed), 0)::BIGINT AS cost,
       revenue - cost AS margin, margin / nullif(revenue, 0) AS margin_rate
FROM (
    SELECT *,
           sls_sales IS NOT NULL AND sls_quantity IS NOT NULL AND prd_cost IS NOT NULL AS is_costed
    FROM sales_at_product_version
    WHERE sls_order_dt IS NOT NULL
)
GROUP BY 1, 2
