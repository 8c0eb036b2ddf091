-- The totals per feed once all files have arrived.
SELECT feed, count(*) AS file_count, count(*) FILTER (status = 'refused') AS refused_files,
       sum(bad_lines)::BIGINT AS bad_lines, sum(rows_loaded)::BIGINT AS rows_loaded
FROM load_bronze
GROUP BY feed
