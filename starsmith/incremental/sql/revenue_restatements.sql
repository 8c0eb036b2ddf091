-- The lines that stand after each night are worked out anew from all deliveries up to it.
WITH deliveries AS (
    SELECT *, DATE '0001-01-01' AS extract_date FROM crm_sales_details
    UNION ALL
    SELECT DISTINCT * FROM crm_sales_delta WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL
), lines AS (
    SELECT strftime(ordered, '%Y-%m') AS month, amount, extract_date AS came,
           list(DISTINCT extract_date) OVER (
               PARTITION BY trim(sls_ord_num, ' '), trim(sls_prd_key, ' ')
           ) AS nights_of_key
    FROM judged_sales(crm_sales_details := deliveries)
), standing AS (
    SELECT *, came < as_of AND list_contains(nights_of_key, as_of) AS goes,
           came > list_min(nights_of_key) AS corrects
    FROM lines JOIN (SELECT DISTINCT extract_date AS as_of FROM crm_sales_delta) ON came <= as_of
    WHERE len(list_filter(nights_of_key, lambda night: night > came AND night < as_of)) = 0
)
SELECT as_of, month, count(*) FILTER (NOT goes) AS line_count,
       CAST(coalesce(sum(amount) FILTER (NOT goes), 0) AS BIGINT) AS revenue,
       CAST(coalesce(sum(amount) FILTER (came = as_of AND NOT corrects), 0) AS BIGINT)
           AS added_revenue,
       CAST(coalesce(sum(amount) FILTER (came = as_of AND corrects), 0) AS BIGINT)
           AS corrected_revenue,
       CAST(coalesce(sum(amount) FILTER (goes), 0) AS BIGINT) AS replaced_revenue
FROM standing GROUP BY ALL
