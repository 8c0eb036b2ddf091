-- The fact with its order month and the main attributes of both dimensions.
SELECT f.*, strftime(order_date, '%Y-%m') AS order_month,
       customer_id, country, gender, marital_status, birthdate,
       product_number, category, sub_category, product_line, product_cost
FROM fact_sales f
LEFT JOIN dim_customers c ON c.customer_key = f.customer_key
LEFT JOIN dim_products p ON p.product_key = f.product_key
