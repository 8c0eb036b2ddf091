-- Ids numbered in order of arrival, the first load's coming first.
SELECT customer_id,
       row_number() OVER (ORDER BY first_seen NULLS FIRST, customer_id) AS customer_key, first_seen
FROM (
    SELECT DISTINCT cst_id AS customer_id, NULL::DATE AS first_seen FROM crm_cust_info
    UNION ALL
    SELECT cst_id, min(extract_date)
    FROM crm_cust_delta ANTI JOIN crm_cust_info USING (cst_id)
    GROUP BY cst_id
)
WHERE customer_id IS NOT NULL
