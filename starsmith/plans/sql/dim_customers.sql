-- Customers with their ERP demographics and country, numbered from 1.
WITH described AS (
    SELECT cst_id AS customer_id, cst_key AS customer_number,
           cst_firstname AS first_name, cst_lastname AS last_name, cntry AS country,
           cst_marital_status AS marital_status, bdate AS birthdate,
           coalesce(nullif(cst_gndr, 'n/a'), gen, 'n/a') AS gender,
           $iso_date(cst_create_date) AS create_date
    FROM silver_customers
    LEFT JOIN silver_demographics d ON trim(d.cid, ' ') = trim(cst_key, ' ')
    LEFT JOIN silver_locations l ON trim(l.cid, ' ') = trim(cst_key, ' ')
)
SELECT row_number() OVER (
           ORDER BY customer_id, country NULLS FIRST, birthdate NULLS FIRST, gender
       ) AS customer_key, *
FROM described
