-- Raw ids that are repeated or missing.
SELECT table_name, id, count(*) AS duplicate_count
FROM (SELECT 'crm_cust_info' AS table_name, cst_id AS id FROM crm_cust_info
      UNION ALL SELECT 'crm_prd_info', prd_id FROM crm_prd_info)
GROUP BY ALL
HAVING count(id) <> 1
