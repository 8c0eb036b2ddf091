-- Each customer's first dimension row without and with the nightly changes, where they differ.
WITH was AS (
    SELECT DISTINCT ON (customer_id) * FROM dim_customers ORDER BY customer_key
), rebuilt AS (
    SELECT DISTINCT ON (customer_id) *
    FROM dim_customers(crm_cust_info := all_customer_records)
    ORDER BY customer_key
), compared AS (
    SELECT customer_id, o.customer_key AS old_key, n.customer_key AS new_key,
           concat_ws(',',
               if(o.customer_number IS DISTINCT FROM n.customer_number, 'customer_number', NULL),
               if(o.first_name IS DISTINCT FROM n.first_name, 'first_name', NULL),
               if(o.last_name IS DISTINCT FROM n.last_name, 'last_name', NULL),
               if(o.country IS DISTINCT FROM n.country, 'country', NULL),
               if(o.marital_status IS DISTINCT FROM n.marital_status, 'marital_status', NULL),
               if(o.birthdate IS DISTINCT FROM n.birthdate, 'birthdate', NULL),
               if(o.gender IS DISTINCT FROM n.gender, 'gender', NULL),
               if(o.create_date IS DISTINCT FROM n.create_date, 'create_date', NULL)) AS differing
    FROM rebuilt n LEFT JOIN was o USING (customer_id)
)
SELECT customer_id,
       CASE WHEN old_key IS NULL THEN 'added' WHEN differing <> '' THEN 'changed'
            WHEN old_key <> new_key THEN 'renumbered' END AS change_type,
       old_key, new_key, if(change_type = 'changed', differing, '') AS changed_columns
FROM compared
WHERE change_type IS NOT NULL
