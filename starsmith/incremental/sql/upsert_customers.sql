-- The cleansed customers of all records, compared with those of the first load.
SELECT merged.*,
       CASE WHEN stored.cst_id IS NULL THEN 'inserted'
            WHEN stored IS DISTINCT FROM merged THEN 'updated' ELSE 'unchanged' END AS outcome
FROM silver_customers(crm_cust_info := all_customer_records) merged
LEFT JOIN silver_customers stored ON stored.cst_id = merged.cst_id
