-- The number of findings of each check of the star.
SELECT *, findings = 0 AS passed
FROM (
    SELECT 'customer_key_unique' AS check_name, count(*) AS findings
    FROM (SELECT 1 FROM dim_customers GROUP BY customer_key HAVING count(*) > 1)
    UNION ALL SELECT 'product_key_unique', count(*)
              FROM (SELECT 1 FROM dim_products GROUP BY product_key HAVING count(*) > 1)
    UNION ALL SELECT 'check_fact_orphans', count(*) FROM check_fact_orphans
    UNION ALL SELECT 'check_business_keys', count(*) FROM check_business_keys
    UNION ALL SELECT 'check_fact_grain', count(*) FROM check_fact_grain
    UNION ALL SELECT 'amount_rule', count(*) FROM fact_sales
              WHERE sales_amount <> quantity::BIGINT * price
)
