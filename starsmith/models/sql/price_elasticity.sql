-- Per category, the slope of log quantity on log price, both centred within each product.
WITH centred AS (
    SELECT category, product_key,
           ln(price) - avg(ln(price)) OVER product AS x,
           ln(quantity) - avg(ln(quantity)) OVER product AS y,
           min(price) OVER product <> max(price) OVER product AS price_varies
    FROM sales_wide
    WHERE product_key IS NOT NULL AND price > 0 AND quantity > 0
    WINDOW product AS (PARTITION BY product_key)
)
SELECT category, count(*) AS line_count, count(DISTINCT product_key) AS product_count,
       if(bool_or(price_varies), sum(x * y) / nullif(sum(x * x), 0), NULL) AS elasticity
FROM centred
GROUP BY category
