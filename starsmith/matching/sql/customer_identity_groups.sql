-- For each id, the ids that it reaches through shared numbers and matching names.
WITH RECURSIVE links AS (
    SELECT a.customer_id AS source, b.customer_id AS target
    FROM dim_customers a
    JOIN dim_customers b ON trim(a.customer_number, ' ') = nullif(trim(b.customer_number, ' '), '')
    UNION SELECT customer_id_a, customer_id_b FROM customer_name_matches
    UNION SELECT customer_id_b, customer_id_a FROM customer_name_matches
), reach(customer_id, other) AS (
    SELECT customer_id, customer_id FROM dim_customers
    UNION
    SELECT customer_id, target FROM reach JOIN links ON source = other
)
SELECT customer_id, min(other) AS master_id, count(*) AS group_size FROM reach GROUP BY ALL
