-- Current product versions with their categories, numbered from 1.
WITH described AS (
    SELECT prd_id AS product_id, prd_key AS product_number, prd_nm AS product_name,
           cat_id AS category_id, cat AS category, subcat AS sub_category, maintenance,
           prd_cost AS product_cost, prd_line AS product_line, prd_start_dt AS start_date
    FROM silver_products
    LEFT JOIN silver_categories ON trim(id, ' ') = trim(cat_id, ' ')
    WHERE prd_end_dt IS NULL
)
SELECT row_number() OVER (
           ORDER BY start_date NULLS FIRST, product_number NULLS FIRST, product_id NULLS FIRST,
                    product_name NULLS FIRST, category_id NULLS FIRST, category NULLS FIRST,
                    sub_category NULLS FIRST, maintenance NULLS FIRST, product_cost NULLS FIRST,
                    product_line
       ) AS product_key, *
FROM described
