-- Ids with the same birthdate and country whose names are at most two edits apart.
-- DuckDB counts edits in bytes, so each pair's letters are first renamed to single bytes.
WITH named AS (
    SELECT DISTINCT customer_id, birthdate, country, lower(first_name || ' ' || last_name) AS name,
           string_split(name, '') AS letters, if(strlen(name) = length(name), 1, 4) AS letter_bytes
    FROM dim_customers
    WHERE country <> 'n/a' AND first_name <> '' AND last_name <> ''
), compared AS (
    SELECT a.customer_id AS customer_id_a, b.customer_id AS customer_id_b,
           a.letters AS x, b.letters AS y, list_sort(list_distinct(x || y)) AS alphabet
    FROM named a JOIN named b USING (birthdate, country)
    WHERE a.customer_id < b.customer_id
          AND levenshtein(a.name, b.name) <= 2 * greatest(a.letter_bytes, b.letter_bytes)
)
SELECT customer_id_a, customer_id_b,
       min(levenshtein(
           array_to_string([chr(list_position(alphabet, letter)) FOR letter IN x], ''),
           array_to_string([chr(list_position(alphabet, letter)) FOR letter IN y], '')
       ))::INTEGER AS name_distance
FROM compared
GROUP BY ALL
HAVING name_distance <= 2
