-- Revenue per order month; undated lines form a null month.
SELECT order_month AS month, sum(sales_amount)::BIGINT AS revenue
FROM sales_wide
GROUP BY ALL
