-- The raw products from lines of exactly seven plain or quoted fields.
WITH form AS (
    SELECT regexp_replace(line_text, '\r\z', '') || ',' AS line
    FROM extract_lines
    WHERE feed = 'crm_prd_info' AND line_no <> 1
), fields AS (
    SELECT [nullif(CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
            FOR field IN regexp_extract_all(line, '("(?:[^"]|"")*"|[^",][^,]*|),', 1)] AS f
    FROM form
    WHERE regexp_full_match(line, '(("([^"]|"")*"|[^",][^,]*|),){7}')
)
SELECT $bigint(f[1]) AS prd_id, f[2] AS prd_key, f[3] AS prd_nm, f[4] AS prd_cost,
       f[5] AS prd_line, f[6] AS prd_start_dt, f[7] AS prd_end_dt
FROM fields
WHERE (f[1] IS NULL OR prd_id IS NOT NULL)
  AND coalesce(list_max([length(field) FOR field IN f]), 0) <= 50
