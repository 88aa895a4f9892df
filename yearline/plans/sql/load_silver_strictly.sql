WITH accepted AS (
  SELECT * FROM parsed
  QUALIFY NOT bool_or(date IS NOT NULL AND year IS NULL OR value IS NOT NULL AND number IS NULL)
    OVER (PARTITION BY _batch_id)
),
typed AS (
  SELECT trim(country_id, ' ') AS country_code,
    trim(coalesce(_indicator, indicator_id), ' ') AS indicator_code, year, number AS gdp_value,
    trim(_ingestion_timestamp, ' ') AS _ingestion_timestamp, ingestion_timestamp
  FROM accepted
),
winners AS (
  SELECT DISTINCT ON (country_code, indicator_code, year) * FROM typed
  WHERE country_code IS NOT NULL AND indicator_code IS NOT NULL AND year IS NOT NULL
  ORDER BY _ingestion_timestamp DESC, ingestion_timestamp DESC, gdp_value DESC
)
SELECT country_code, indicator_code, year, gdp_value, _ingestion_timestamp, ingestion_timestamp
FROM silver_observations ANTI JOIN winners USING (country_code, indicator_code, year)
UNION ALL
SELECT w.* FROM winners w LEFT JOIN silver_observations USING (country_code, indicator_code, year)
