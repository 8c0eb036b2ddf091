-- One record per person: the latest known value of each attribute, and the purchases of all ids.
WITH records AS (
    SELECT master_id, birthdate, create_date, customer_key,
           nullif(nullif(COLUMNS('_number|_name|country|marital_status|gender'), ''), 'n/a')
    FROM dim_customers JOIN customer_identity_groups USING (customer_id)
), ranked AS (
    SELECT *, row_number() OVER (ORDER BY create_date DESC NULLS LAST, customer_key DESC) AS age
    FROM records AS r (master_id, birthdate, create_date, customer_key,
                       customer_number, first_name, last_name, country, marital_status, gender)
), people AS (
    SELECT master_id, arg_min(customer_number, age) AS customer_number,
           arg_min(first_name, age) AS first_name, arg_min(last_name, age) AS last_name,
           arg_min(country, age) AS country, arg_min(marital_status, age) AS marital_status,
           arg_min(birthdate, age) AS birthdate, arg_min(gender, age) AS gender
    FROM ranked GROUP BY master_id
), purchases AS (
    SELECT master_id, count(DISTINCT customer_id) AS id_count, count(sls_cust_id) AS line_count,
           CAST(coalesce(sum(sls_sales), 0) AS BIGINT) AS revenue,
           min(sls_order_dt) AS first_order_date, max(sls_order_dt) AS last_order_date
    FROM customer_identity_groups LEFT JOIN silver_sales ON sls_cust_id = customer_id
    GROUP BY master_id
)
SELECT master_id, id_count, people.* EXCLUDE (master_id),
       line_count, revenue, first_order_date, last_order_date
FROM people JOIN purchases USING (master_id)
