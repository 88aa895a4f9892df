WITH dated AS (SELECT *, CAST(ingestion_timestamp AS DATE) AS load_date FROM conformed),
fates AS (
  SELECT load_date,
    CASE
      WHEN country_code IS NULL OR indicator_code IS NULL OR year IS NULL THEN 'quarantined'
      WHEN row_number() OVER same_key > rank() OVER same_key THEN 'superseded'
      WHEN rank() OVER same_key = 1 AND stored IS NULL THEN 'inserted'
      ELSE 'updated'
    END AS fate
  FROM dated
  LEFT JOIN (SELECT country_code, indicator_code, year, true AS stored FROM newest_silver)
    USING (country_code, indicator_code, year)
  WINDOW same_key AS (PARTITION BY country_code, indicator_code, year ORDER BY load_date)
)
SELECT load_date, count(*) AS row_count,
  count(*) FILTER (fate = 'quarantined') AS quarantined_rows,
  count(*) FILTER (fate = 'superseded') AS superseded_rows,
  count(*) FILTER (fate = 'inserted') AS inserted_keys,
  count(*) FILTER (fate = 'updated') AS updated_keys
FROM fates GROUP BY load_date
