-- ERP records that surely belong to no CRM customer.
SELECT * FROM erp_customer_numbers
WHERE trim(cleaned_cid, ' ') NOT IN (SELECT trim(cst_key, ' ') FROM silver_customers)
