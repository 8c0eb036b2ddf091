-- Products whose last raw version has ended by 2026-06-30, and their order lines since.
WITH last_versions AS (
    SELECT prd_key, prd_id,
           $iso_date(prd_start_dt) AS start_date, $iso_date(prd_end_dt) AS source_end_date
    FROM crm_prd_info
    WHERE prd_key IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY prd_key
        ORDER BY start_date DESC NULLS LAST, prd_id DESC NULLS LAST, source_end_date DESC NULLS LAST
    ) = 1
)
SELECT v.*, count(sls_order_dt) AS lines_after_end
FROM last_versions v
LEFT JOIN silver_sales
       ON trim(sls_prd_key, ' ') = trim(prd_key[7:], ' ') AND sls_order_dt > source_end_date
WHERE source_end_date <= DATE '2026-06-30'
GROUP BY ALL
