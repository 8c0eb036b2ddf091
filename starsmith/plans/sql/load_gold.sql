-- The size, null cells, distinct keys and revenue of the three gold tables.
SELECT 'dim_customers' AS table_name, count(*) AS row_count,
       coalesce(sum(len(cells) - list_count(cells)), 0)::BIGINT AS null_cells,
       count(DISTINCT customer_key) AS customer_keys, NULL AS product_keys, NULL AS revenue
FROM (SELECT *, [UNPACK(COLUMNS(*)::VARCHAR)] AS cells FROM dim_customers)
UNION ALL
SELECT 'dim_products', count(*), coalesce(sum(len(cells) - list_count(cells)), 0)::BIGINT,
       NULL, count(DISTINCT product_key), NULL
FROM (SELECT *, [UNPACK(COLUMNS(*)::VARCHAR)] AS cells FROM dim_products)
UNION ALL
SELECT 'fact_sales', count(*), coalesce(sum(len(cells) - list_count(cells)), 0)::BIGINT,
       count(DISTINCT customer_key), count(DISTINCT product_key), sum(sales_amount)::BIGINT
FROM (SELECT *, [UNPACK(COLUMNS(*)::VARCHAR)] AS cells FROM fact_sales)
