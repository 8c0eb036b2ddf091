-- The merged product versions, cleansed from scratch.
SELECT * FROM silver_products(crm_prd_info := merged_product_records)
