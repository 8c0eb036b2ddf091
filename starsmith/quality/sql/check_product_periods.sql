-- Raw product versions whose stated end isn't the day before the next later start of their key.
WITH dated AS (
    SELECT prd_key, prd_id,
           $iso_date(prd_start_dt) AS start_date, $iso_date(prd_end_dt) AS source_end_date
    FROM crm_prd_info
), starts AS (
    SELECT DISTINCT prd_key, start_date FROM dated WHERE start_date IS NOT NULL
)
SELECT v.*, n.start_date AS next_start_date,
       CAST(n.start_date - v.source_end_date - 1 AS INTEGER) AS gap_days
FROM dated v
ASOF JOIN starts n ON n.prd_key = v.prd_key AND v.start_date < n.start_date
WHERE gap_days <> 0
