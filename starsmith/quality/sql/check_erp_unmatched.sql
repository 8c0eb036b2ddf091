-- ERP records that join to no CRM customer.
SELECT * FROM erp_customer_numbers
WHERE NOT EXISTS (SELECT 1 FROM silver_customers WHERE trim(cst_key, ' ') = trim(cleaned_cid, ' '))
