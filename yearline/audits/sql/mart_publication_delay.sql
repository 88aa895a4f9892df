WITH loads AS (
  SELECT ingestion_timestamp AS loaded_at, count(*) AS n FROM silver_observations GROUP BY 1
),
waits AS (
  SELECT table_name, loaded_at, n,
    min(last_refreshed_at) FILTER (silver_max_last_updated >= loaded_at) AS published_at,
    if(published_at < loaded_at, 0, (epoch_us(published_at) - epoch_us(loaded_at)) // 1000000)
      AS delay
  FROM refresh_log JOIN loads ON loaded_at IS NOT NULL GROUP BY 1, 2, 3
)
SELECT table_name, CAST(date_trunc('month', loaded_at) AS DATE) AS load_month,
  CAST(sum(n) AS BIGINT) AS row_count,
  CAST(sum(if(delay IS NULL, n, 0)) AS BIGINT) AS unpublished_rows,
  sum(delay * n) / sum(n) FILTER (delay IS NOT NULL) AS mean_delay, max(delay) AS max_delay
FROM waits GROUP BY 1, 2
