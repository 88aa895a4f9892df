-- A marked extra row of nulls keeps every column in the result, even for an empty table.
WITH cells AS (
  FROM (SELECT *, true AS stored FROM bronze_records UNION ALL BY NAME SELECT NULL AS stored)
  UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (ingestion_timestamp, stored))))
)
SELECT column_name, count(stored) AS row_count, count(stored) - count(text) AS null_rows,
  count(*) FILTER (trim(text, ' ') = '') AS blank_rows,
  count(*) FILTER (trim(text, ' ') NOT IN ('', text)) AS padded_rows,
  count(DISTINCT text) AS distinct_values, CAST(max(length(text)) AS INT) AS max_length
FROM cells GROUP BY column_name
