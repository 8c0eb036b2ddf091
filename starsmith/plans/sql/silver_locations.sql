-- ERP locations without dashes in the number, and with country names for codes.
SELECT replace(cid, '-', '') AS cid,
       CASE upper(country)
            WHEN 'DE' THEN 'Germany' WHEN 'US' THEN 'United States' WHEN 'USA' THEN 'United States'
            WHEN '' THEN 'n/a' ELSE country END AS cntry,
       * EXCLUDE (cid, cntry, country)
FROM (SELECT *, coalesce(trim(cntry, ' '), '') AS country FROM erp_loc_a101)
