WITH versions AS (
  SELECT *, trim(country_id, ' ') AS country_code,
    trim(coalesce(_indicator, indicator_id), ' ') AS indicator_code,
    rank() OVER (
      PARTITION BY country_code, indicator_code, year
      ORDER BY trim(_ingestion_timestamp, ' ') DESC, ingestion_timestamp DESC
    ) AS place
  FROM parsed
)
SELECT CASE
    WHEN country_code IS NOT NULL AND indicator_code IS NOT NULL AND year IS NOT NULL
      AND place > 1 AND ingestion_timestamp < TIMESTAMP '2025-04-01' THEN 'archive'
    ELSE 'bronze'
  END AS destination,
  country, indicator, date, value, _indicator, _batch_id, _ingestion_timestamp, ingestion_timestamp
FROM versions
