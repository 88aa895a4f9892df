SELECT indicator_code, count(*) FILTER (raw) AS bronze_rows, count(*) FILTER (NOT raw) AS silver_rows,
  max(ingestion_timestamp) FILTER (raw) AS bronze_mark,
  max(ingestion_timestamp) FILTER (NOT raw) AS silver_mark,
  coalesce(bronze_mark > coalesce(silver_mark, '-infinity'), false) AS silver_behind
FROM (SELECT *, true AS raw FROM conformed UNION ALL SELECT *, false FROM trimmed_silver)
GROUP BY indicator_code
