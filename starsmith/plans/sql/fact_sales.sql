-- Order lines under the dimensions' surrogate keys.
SELECT * EXCLUDE (sls_prd_key, sls_cust_id) FROM traced_sales
