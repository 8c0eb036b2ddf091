-- Each month's lines and revenue as received, as repaired and in the star.
WITH received AS (
    SELECT strftime(ordered, '%Y-%m') AS order_month, count(*) AS source_rows,
           count(*) FILTER (s IS DISTINCT FROM amount) AS repaired_rows,
           coalesce(sum(s), 0)::BIGINT AS raw_amount,
           coalesce(sum(amount), 0)::BIGINT AS silver_amount
    FROM judged_sales
    GROUP BY ALL
), published AS (
    SELECT strftime(order_date, '%Y-%m') AS fact_month, count(*) AS fact_rows,
           coalesce(sum(sales_amount), 0)::BIGINT AS fact_amount,
           coalesce(sum(sales_amount) FILTER (product_key IS NOT NULL AND customer_key IS NOT NULL),
                    0)::BIGINT AS linked_amount
    FROM fact_sales
    GROUP BY ALL
)
SELECT order_month, source_rows, repaired_rows, fact_rows,
       raw_amount, silver_amount, fact_amount, linked_amount
FROM received JOIN published ON order_month IS NOT DISTINCT FROM fact_month
