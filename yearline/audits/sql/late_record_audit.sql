SELECT country_code, indicator_code, year, gdp_value, _ingestion_timestamp, ingestion_timestamp,
  max(_ingestion_timestamp) OVER (
    PARTITION BY country_code, indicator_code, year ORDER BY ingestion_timestamp
    RANGE UNBOUNDED PRECEDING EXCLUDE GROUP
  ) AS newer_fetch
FROM keyed
QUALIFY _ingestion_timestamp < newer_fetch
