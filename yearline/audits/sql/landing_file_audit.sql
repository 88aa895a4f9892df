WITH files AS (
  SELECT file_name, min(landed_at) AS landed_at, count(*) AS line_count,
    count(*) FILTER (blank) AS blank_lines,
    count(*) FILTER (NOT blank AND record IS NULL) AS malformed_lines,
    count(*) FILTER (NOT blank) - count(DISTINCT line) FILTER (NOT blank) AS repeated_lines,
    list(line ORDER BY line_no) AS content
  FROM landed GROUP BY file_name
)
SELECT * EXCLUDE (content),
  nullif(first(file_name) OVER (PARTITION BY content ORDER BY landed_at, file_name), file_name)
    AS copy_of
FROM files
