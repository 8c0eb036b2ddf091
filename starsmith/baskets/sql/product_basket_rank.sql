-- Twenty iterations of weighted PageRank over the frequent pairs.
WITH RECURSIVE links AS (
    SELECT product_a AS source, product_b AS target, pair_orders FROM basket_pairs
    UNION ALL SELECT product_b, product_a, pair_orders FROM basket_pairs
), shares AS MATERIALIZED (
    SELECT source, target, pair_orders / sum(pair_orders) OVER (PARTITION BY source) AS share,
           count(DISTINCT source) OVER () AS n
    FROM links
), scores(iteration, product_number, link_count, score) AS (
    SELECT 0, source, count(*), 1 / any_value(n) FROM shares GROUP BY source
    UNION ALL
    SELECT iteration + 1, target, count(*), 0.15::DOUBLE / any_value(n) + 0.85 * sum(score * share)
    FROM scores JOIN shares ON source = product_number
    WHERE iteration < 20
    GROUP BY iteration, target
)
SELECT product_number, link_count, score FROM scores WHERE iteration = 20
