-- Birthdates that are unreadable, before 1945 or after 2026-06-30.
SELECT cid, bdate, gen,
       CASE WHEN born IS NULL THEN 'unreadable'
            WHEN born < DATE '1945-01-01' THEN 'too_old'
            WHEN born > DATE '2026-06-30' THEN 'future' END AS reason
FROM (SELECT *, $iso_date(bdate) AS born FROM erp_cust_az12)
WHERE bdate IS NOT NULL AND reason IS NOT NULL
