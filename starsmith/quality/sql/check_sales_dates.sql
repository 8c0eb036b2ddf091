-- Date texts of order lines that aren't real eight-digit days.
SELECT column_name, raw_value,
       CASE WHEN regexp_full_match(raw_value, '[+-]?[0-9]+ *')
                 AND TRY_CAST(raw_value AS DOUBLE) <= 0 THEN 'not_positive'
            WHEN NOT regexp_full_match(raw_value, '[0-9]{8} *') THEN 'wrong_form'
            WHEN $compact_date(raw_value) IS NULL THEN 'no_such_day' END AS reason,
       row_count
FROM raw_values
WHERE column_name IN ('sls_order_dt', 'sls_ship_dt', 'sls_due_dt')
  AND raw_value IS NOT NULL AND reason IS NOT NULL
