-- Typed product versions, each ending the day before the next one of its full key starts.
WITH typed AS (
    SELECT prd_id, prd_key AS full_key, prd_nm,
           CASE WHEN prd_cost IS NULL THEN 0 ELSE $int(prd_cost) END AS prd_cost,
           CASE upper(trim(prd_line, ' '))
                WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road' WHEN 'S' THEN 'Other Sales'
                WHEN 'T' THEN 'Touring' ELSE 'n/a' END AS prd_line,
           $iso_date(prd_start_dt) AS prd_start_dt
    FROM crm_prd_info
)
SELECT prd_id, replace(full_key[:5], '-', '_') AS cat_id, full_key[7:] AS prd_key,
       prd_nm, prd_cost, prd_line, prd_start_dt, lead(prd_start_dt) OVER versions - 1 AS prd_end_dt
FROM typed
WINDOW versions AS (
    PARTITION BY full_key
    ORDER BY prd_start_dt NULLS FIRST, prd_id NULLS FIRST, prd_nm NULLS FIRST,
             prd_cost NULLS FIRST, prd_line
)
