WITH raw AS (
  SELECT country_code, indicator_code, year, gdp_value, _ingestion_timestamp, ingestion_timestamp
  FROM conformed
  UNION ALL
  SELECT trim(record ->> '$.country.id', ' '),
    trim(coalesce(record ->> '$._indicator', record ->> '$.indicator.id'), ' '),
    try_cast(regexp_extract(record ->> '$.date', '^ *[+-]?[0-9]+ *$') AS INT),
    try_cast(record ->> '$.value' AS DOUBLE), trim(record ->> '$._ingestion_timestamp', ' '),
    TIMESTAMP 'infinity'
  FROM landed
),
winners AS (
  SELECT DISTINCT ON (country_code, indicator_code, year) * FROM raw
  WHERE country_code IS NOT NULL AND indicator_code IS NOT NULL AND year IS NOT NULL
  ORDER BY _ingestion_timestamp DESC, ingestion_timestamp DESC, gdp_value DESC
),
merged AS (
  SELECT country_code, indicator_code, year, gdp_value, _ingestion_timestamp, ingestion_timestamp
  FROM silver_observations ANTI JOIN winners USING (country_code, indicator_code, year)
  UNION ALL
  SELECT w.* FROM winners w LEFT JOIN silver_observations USING (country_code, indicator_code, year)
)
SELECT country_code, indicator_code, year, gdp_value,
  lag(gdp_value) OVER (
    PARTITION BY country_code, indicator_code
    ORDER BY year NULLS FIRST, _ingestion_timestamp NULLS FIRST, gdp_value NULLS FIRST
  ) AS prev_year_gdp,
  (gdp_value - prev_year_gdp) / nullif(prev_year_gdp, 0) * 100 AS yoy_growth_pct
FROM merged
