-- Streaming the order lines gives the same fact as loading them at once.
SELECT * FROM fact_sales
