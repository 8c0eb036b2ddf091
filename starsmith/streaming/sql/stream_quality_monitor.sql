-- Each night's order lines, counted by fault.
WITH faults AS (
    SELECT extract_date, ordered IS NULL AS bad_date, NOT is_sound AS bad_amount,
           NOT EXISTS (SELECT 1 FROM crm_cust_info WHERE cst_id = customer_id) AS stranger,
           coalesce(extract_date - ordered > 7, false) AS late
    FROM judged_sales(crm_sales_details := crm_sales_delta)
)
SELECT extract_date, count(*) AS row_count, count(*) FILTER (bad_date) AS bad_date_rows,
       count(*) FILTER (bad_amount) AS bad_amount_rows,
       count(*) FILTER (stranger) AS unknown_customer_rows, count(*) FILTER (late) AS late_rows,
       count(*) FILTER (NOT (bad_date OR bad_amount OR stranger OR late)) AS clean_rows
FROM faults
GROUP BY ALL
