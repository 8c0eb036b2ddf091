-- The raw product versions after each id's latest delivery has replaced its stored rows.
SELECT * FROM crm_prd_info ANTI JOIN crm_prd_delta USING (prd_id)
UNION ALL
SELECT DISTINCT * EXCLUDE (extract_date)
FROM crm_prd_delta
WHERE prd_id IS NOT NULL
QUALIFY extract_date = max(extract_date) OVER (PARTITION BY prd_id)
