SELECT *, coalesce(silver_mark > coalesce(logged_mark, '-infinity'), false) AS stale,
  (
    SELECT count(*) FROM silver_observations
    WHERE ingestion_timestamp > coalesce(logged_mark, '-infinity')
  ) AS pending_rows
FROM mart_marks
