-- The raw product versions as loaded from a delivery.
SELECT $bigint(f[1]) AS prd_id, f[2] AS prd_key, f[3] AS prd_nm, f[4] AS prd_cost,
       f[5] AS prd_line, f[6] AS prd_start_dt, f[7] AS prd_end_dt
FROM judged_lines
WHERE feed = 'crm_prd_info' AND is_loaded
