-- The lines of a delivery that can't be loaded.
SELECT feed, file_name, line_no, reason, CAST(len(f) AS INTEGER) AS field_count, line_text
FROM judged_lines
WHERE reason IS NOT NULL
