-- The raw order lines after each key's latest delivery has replaced its stored rows.
SELECT *, NULL::DATE AS extract_date
FROM crm_sales_details s
ANTI JOIN keyed_sales_changes ON line_key = [trim(s.sls_ord_num, ' '), trim(s.sls_prd_key, ' ')]
UNION ALL
SELECT DISTINCT * EXCLUDE (line_key)
FROM keyed_sales_changes
QUALIFY extract_date = max(extract_date) OVER (PARTITION BY line_key)
