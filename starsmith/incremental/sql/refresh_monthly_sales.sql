-- Each month before and after the merge, and whether it lost or gained a line.
WITH lines AS (
    SELECT false AS is_new, sls_order_dt, sls_sales,
           EXISTS (SELECT 1 FROM keyed_sales_changes
                   WHERE line_key = [trim(s.sls_ord_num, ' '), trim(s.sls_prd_key, ' ')]) AS moved
    FROM silver_sales s
    UNION ALL
    SELECT true, sls_order_dt, sls_sales, extract_date IS NOT NULL FROM upsert_sales
)
SELECT strftime(sls_order_dt, '%Y-%m') AS month,
       count(*) FILTER (NOT is_new) AS old_lines, count(*) FILTER (is_new) AS new_lines,
       coalesce(sum(sls_sales) FILTER (NOT is_new), 0)::BIGINT AS old_revenue,
       coalesce(sum(sls_sales) FILTER (is_new), 0)::BIGINT AS new_revenue,
       bool_or(moved) AS affected
FROM lines
GROUP BY ALL
