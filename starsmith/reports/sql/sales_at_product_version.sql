-- Each order line with the product version that was valid on its order date.
SELECT sls_ord_num, sls_prd_key, sls_order_dt, sls_sales, sls_quantity,
       prd_id, prd_start_dt, prd_cost, prd_line
FROM (SELECT *, row_number() OVER () AS line_id FROM silver_sales)
LEFT JOIN silver_products
       ON trim(prd_key, ' ') = trim(sls_prd_key, ' ')
      AND sls_order_dt BETWEEN prd_start_dt AND coalesce(prd_end_dt, DATE '9999-12-31')
QUALIFY row_number() OVER (
    PARTITION BY line_id
    ORDER BY prd_start_dt DESC, prd_id DESC NULLS LAST, prd_cost DESC NULLS LAST, prd_line DESC
) = 1
