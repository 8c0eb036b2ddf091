-- Dated customer records under an id that stands for the customer and the day together.
SELECT * REPLACE ({id: cst_id, day: $iso_date(cst_create_date)} AS cst_id)
FROM all_customer_records r
WHERE r.cst_id IS NOT NULL AND $iso_date(cst_create_date) IS NOT NULL
