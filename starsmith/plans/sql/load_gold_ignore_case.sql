-- The flat star with text keys matched in lower case. Keys that the result doesn't show are lowered
-- beforehand; a category is listed under every spelling that a product has for it.
WITH lowered_customers AS (
    SELECT * REPLACE (lower(trim(cst_key, ' ')) AS cst_key) FROM silver_customers
), customers AS (
    SELECT row_number() OVER (
               ORDER BY customer_id, country NULLS FIRST, birthdate NULLS FIRST, gender
           ) AS customer_key, *
    FROM (
        SELECT cst_id AS customer_id, cntry AS country, cst_marital_status AS marital_status,
               bdate AS birthdate, coalesce(nullif(cst_gndr, 'n/a'), gen, 'n/a') AS gender
        FROM lowered_customers
        LEFT JOIN silver_demographics d ON lower(trim(d.cid, ' ')) = cst_key
        LEFT JOIN silver_locations l ON lower(trim(l.cid, ' ')) = cst_key
    )
), respelt_categories AS (
    SELECT spelling AS id, cat, subcat, maintenance
    FROM (SELECT DISTINCT trim(cat_id, ' ') AS spelling FROM silver_products)
    JOIN silver_categories ON lower(trim(id, ' ')) = lower(spelling)
)
SELECT sls_ord_num AS order_number, product_key, customer_key, sls_order_dt AS order_date,
       sls_ship_dt AS shipping_date, sls_due_dt AS due_date, sls_sales AS sales_amount,
       sls_quantity AS quantity, sls_price AS price, strftime(sls_order_dt, '%Y-%m') AS order_month,
       customer_id, country, gender, marital_status, birthdate,
       product_number, category, sub_category, product_line, product_cost
FROM silver_sales
LEFT JOIN customers ON customer_id = sls_cust_id
LEFT JOIN dim_products(erp_px_cat_g1v2 := respelt_categories)
       ON lower(trim(product_number, ' ')) = lower(trim(sls_prd_key, ' '))
