SELECT column_name, regexp_replace(text, '[0-9]+', '9', 'g') AS shape, count(*) AS row_count,
  count(DISTINCT _batch_id) AS batch_count, min(text) AS example
FROM (
  SELECT 'date' AS column_name, date AS text, _batch_id FROM parsed WHERE year IS NULL
  UNION ALL
  SELECT 'value', value, _batch_id FROM parsed WHERE number IS NULL
)
WHERE text IS NOT NULL GROUP BY 1, 2
