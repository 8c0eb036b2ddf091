-- Fact rows without a product or without a customer.
SELECT *, product_key IS NULL AS missing_product, customer_key IS NULL AS missing_customer
FROM traced_sales
WHERE missing_product OR missing_customer
