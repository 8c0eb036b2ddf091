-- Raw combinations of amount, quantity and price that break the amount rule.
SELECT sls_sales, sls_quantity, sls_price, count(*) AS row_count
FROM judged_sales
WHERE NOT is_sound
GROUP BY ALL
ORDER BY ALL NULLS FIRST
