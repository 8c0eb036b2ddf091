-- Pairs of products that share at least five baskets, with their lift.
WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY product) AS baskets FROM basket_products
)
SELECT a.product AS product_a, b.product AS product_b, count(*) AS pair_orders,
       a.baskets AS orders_a, b.baskets AS orders_b,
       count(*) * (SELECT count(DISTINCT basket) FROM counted) / (a.baskets * b.baskets) AS lift
FROM counted a JOIN counted b ON a.basket = b.basket AND a.product < b.product
GROUP BY a.product, b.product, a.baskets, b.baskets
HAVING count(*) >= 5
