-- Customer numbers that a system lacks or repeats, or on which the systems disagree.
WITH mentions AS (
    SELECT 'crm' AS source, cst_key AS number, cst_gndr AS gender, NULL AS country
    FROM silver_customers
    UNION ALL SELECT 'demographic', cid, gen, NULL FROM silver_demographics
    UNION ALL SELECT 'location', cid, NULL, cntry FROM silver_locations
)
SELECT trim(number, ' ') AS customer_number,
       count(*) FILTER (source = 'crm') AS crm_rows,
       count(*) FILTER (source = 'demographic') AS demographic_rows,
       count(*) FILTER (source = 'location') AS location_rows,
       count(DISTINCT gender) FILTER (gender IN ('Female', 'Male')) = 2 AS gender_conflict,
       count(DISTINCT country) FILTER (country <> 'n/a') > 1 AS country_conflict
FROM mentions
WHERE number IS NOT NULL
GROUP BY 1
HAVING gender_conflict OR country_conflict
       OR [crm_rows, demographic_rows, location_rows] <> [1, 1, 1]
