-- The raw values that the typed layer can't hold.
SELECT table_name, column_name, raw_value,
       CASE WHEN length(raw_value) > 50 THEN 'too_long'
            WHEN column_name IN ('prd_cost', 'sls_sales', 'sls_quantity', 'sls_price')
                 AND $int(raw_value) IS NULL THEN 'bad_number'
            WHEN column_name = 'sls_cust_id' AND $bigint(raw_value) IS NULL THEN 'bad_number'
            WHEN column_name IN ('cst_create_date', 'prd_start_dt', 'bdate')
                 AND $iso_date(raw_value) IS NULL THEN 'bad_date'
            WHEN column_name IN ('sls_order_dt', 'sls_ship_dt', 'sls_due_dt')
                 AND ($int(raw_value) IS NULL
                      OR $int(raw_value) <> 0 AND length(rtrim(raw_value, ' ')) = 8
                         AND $compact_date(raw_value) IS NULL) THEN 'bad_date' END AS reason,
       row_count
FROM raw_values
WHERE raw_value IS NOT NULL AND reason IS NOT NULL
