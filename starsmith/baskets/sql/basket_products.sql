-- The different products of each order.
SELECT DISTINCT sls_ord_num AS basket, trim(sls_prd_key, ' ') AS product
FROM crm_sales_details
WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL
