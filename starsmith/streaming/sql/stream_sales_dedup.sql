-- The different nightly order lines, whichever nights brought them.
SELECT DISTINCT * EXCLUDE (extract_date) FROM crm_sales_delta
