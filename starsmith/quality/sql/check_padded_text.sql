-- Names and category texts with a space at either end.
SELECT table_name, column_name, raw_value,
       raw_value LIKE ' %' AS has_leading, raw_value LIKE '% ' AS has_trailing, row_count
FROM raw_values
WHERE column_name IN ('cst_firstname', 'cst_lastname', 'prd_nm', 'cat', 'subcat', 'maintenance')
  AND (has_leading OR has_trailing)
