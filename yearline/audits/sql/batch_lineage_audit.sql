SELECT _batch_id, count(*) AS row_count,
  count(DISTINCT [country, indicator, date, value]) AS distinct_records,
  count(DISTINCT ingestion_timestamp) AS load_count,
  min(ingestion_timestamp) AS first_loaded, max(ingestion_timestamp) AS last_loaded,
  count(*) FILTER (coalesce(trim(_indicator, ' '), '') = '') AS unstamped_rows,
  count(*) FILTER (trim(_indicator, ' ') NOT IN ('', trim(indicator_id, ' '))) AS mismatched_rows
FROM parsed GROUP BY _batch_id
