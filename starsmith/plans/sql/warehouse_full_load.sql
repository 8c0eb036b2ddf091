-- The flat star over the raw tables that a delivery loads.
SELECT *
FROM sales_wide(
    crm_cust_info := bronze_customers,
    crm_prd_info := bronze_products,
    crm_sales_details := bronze_sales,
    erp_cust_az12 := bronze_demographics,
    erp_loc_a101 := bronze_locations,
    erp_px_cat_g1v2 := bronze_categories
)
