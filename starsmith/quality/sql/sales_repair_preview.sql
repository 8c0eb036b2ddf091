-- Faulty order lines before and after repair.
SELECT sls_ord_num, sls_prd_key, j.sls_sales AS old_sls_sales, sls_quantity,
       j.sls_price AS old_sls_price, amount AS sls_sales, unit_price AS sls_price,
       coalesce(amount > 0 AND q > 0 AND unit_price > 0 AND amount = q * unit_price, false)
           AS consistent
FROM judged_sales j
WHERE NOT is_sound
