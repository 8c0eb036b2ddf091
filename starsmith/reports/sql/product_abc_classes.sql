-- Products by falling revenue, classed by the share of revenue ranked above them.
WITH products AS (
    SELECT trim(sls_prd_key, ' ') AS product_number, sum(sls_sales)::BIGINT AS revenue
    FROM silver_sales
    WHERE sls_prd_key IS NOT NULL
    GROUP BY ALL
    HAVING revenue > 0
), ranked AS (
    SELECT *, row_number() OVER ranking AS position, sum(revenue) OVER ranking AS so_far,
           sum(revenue) OVER () AS overall
    FROM products
    WINDOW ranking AS (ORDER BY revenue DESC, product_number)
)
SELECT product_number, position, revenue, so_far / overall AS cumulative_share,
       CASE WHEN (so_far - revenue) * 100 < overall * 80 THEN 'A'
            WHEN (so_far - revenue) * 100 < overall * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
