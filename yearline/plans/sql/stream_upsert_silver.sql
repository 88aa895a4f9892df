WITH last_merged AS (
  SELECT DISTINCT ON (country_code, indicator_code, year) * FROM conformed
  WHERE country_code IS NOT NULL AND indicator_code IS NOT NULL AND year IS NOT NULL
  ORDER BY date_trunc('month', ingestion_timestamp) DESC,
    _ingestion_timestamp DESC, ingestion_timestamp DESC, gdp_value DESC,
    country_name DESC, countryiso3code DESC, indicator_name DESC, _batch_id DESC
)
SELECT * FROM silver_observations ANTI JOIN last_merged USING (country_code, indicator_code, year)
UNION ALL
SELECT s.* FROM last_merged s
LEFT JOIN silver_observations USING (country_code, indicator_code, year)
