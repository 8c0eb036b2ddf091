-- Sets of two to four products that are in five baskets or more, and in one basket in 2000.
WITH RECURSIVE overall AS (
    SELECT count(DISTINCT basket) AS n, greatest(5, ceil(n / 2000)) AS needed FROM basket_products
), held(basket, members) AS (
    SELECT basket, [product] FROM basket_products
    QUALIFY count(*) OVER (PARTITION BY product) >= (SELECT needed FROM overall)
    UNION ALL
    SELECT basket, list_append(members, product)
    FROM held JOIN basket_products USING (basket)
    WHERE len(members) < 4 AND product > members[-1]
    QUALIFY count(*) OVER (PARTITION BY members, product) >= (SELECT needed FROM overall)
)
SELECT members[1] AS product_1, members[2] AS product_2, members[3] AS product_3,
       members[4] AS product_4, count(*) AS order_count,
       count(*) / (SELECT n FROM overall) AS support
FROM held
WHERE len(members) > 1
GROUP BY members
