-- The customer dimension with each row's completed years on 2026-06-30.
SELECT *, ((20260630 - strftime(birthdate, '%Y%m%d')::INTEGER) // 10000)::INTEGER AS age
FROM dim_customers
