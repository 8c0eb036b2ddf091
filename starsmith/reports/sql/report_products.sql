-- Each current product's sales and its share of its category's revenue.
SELECT *, revenue / nullif(sum(revenue) OVER (PARTITION BY category), 0) AS category_share
FROM (
    SELECT product_key, product_number, category,
           count(DISTINCT order_number) AS order_count,
           count(DISTINCT customer_key) AS customer_count,
           coalesce(sum(sales_amount), 0)::BIGINT AS revenue,
           coalesce(sum(quantity), 0)::BIGINT AS units,
           avg(price) AS avg_price, max(order_date) AS last_order_date
    FROM dim_products LEFT JOIN fact_sales USING (product_key)
    GROUP BY ALL
)
