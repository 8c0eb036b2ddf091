-- The nightly order lines that have a full key, with that key.
SELECT *, [trim(sls_ord_num, ' '), trim(sls_prd_key, ' ')] AS line_key
FROM crm_sales_delta
WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL
