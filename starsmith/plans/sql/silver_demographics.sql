-- ERP demographics as cleansed at noon on 2026-06-30.
SELECT if(upper(cid[:3]) = 'NAS', cid[4:], cid) AS cid,
       if(born BETWEEN DATE '1926-07-01' AND DATE '2026-06-30', born, NULL) AS bdate,
       CASE upper(trim(gen, ' '))
            WHEN 'F' THEN 'Female' WHEN 'FEMALE' THEN 'Female'
            WHEN 'M' THEN 'Male' WHEN 'MALE' THEN 'Male' ELSE 'n/a' END AS gen,
       * EXCLUDE (cid, bdate, gen, born)
FROM (SELECT *, $iso_date(bdate) AS born FROM erp_cust_az12)
