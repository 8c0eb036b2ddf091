-- Raw order lines beside their values as read and as repaired.
WITH typed AS (
    SELECT *,
           $bigint(sls_cust_id) AS customer_id,
           $compact_date(sls_order_dt) AS ordered,
           $compact_date(sls_ship_dt) AS shipped,
           $compact_date(sls_due_dt) AS due,
           CAST($int(sls_sales) AS BIGINT) AS s,
           CAST($int(sls_quantity) AS BIGINT) AS q,
           CAST($int(sls_price) AS BIGINT) AS p
    FROM crm_sales_details
)
SELECT *,
       coalesce(s > 0 AND q > 0 AND p > 0 AND s = q * p, false) AS is_sound,
       TRY_CAST(if(s > 0 AND s = coalesce(q * abs(p), s), s, q * abs(p)) AS INTEGER) AS amount,
       TRY_CAST(if(p > 0, p, trunc(abs(s) / nullif(q, 0))) AS INTEGER) AS unit_price
FROM typed
