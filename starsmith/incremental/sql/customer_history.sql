-- The days on which a customer's state differs from that of the day before, as periods.
WITH states AS (
    SELECT d.cst_id.id AS id, d.cst_id.day AS valid_from,
           struct_pack(cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr) AS state
    FROM silver_customers(crm_cust_info := customer_day_records) d
), changes AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY valid_from)
)
SELECT id AS cst_id, valid_from,
       lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from) - 1 AS valid_to,
       valid_to IS NULL AS is_current, state.*
FROM changes
