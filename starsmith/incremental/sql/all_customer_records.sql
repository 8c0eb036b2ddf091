-- The raw customer records of the first load and of all nights.
SELECT * FROM crm_cust_info
UNION ALL
SELECT * EXCLUDE (extract_date) FROM crm_cust_delta
