WITH last_merged AS (
  SELECT DISTINCT ON (country_code, indicator_code, year) * FROM keyed
  ORDER BY load_month DESC, _ingestion_timestamp DESC, ingestion_timestamp DESC, gdp_value DESC
)
SELECT country_code, indicator_code, year,
  b.gdp_value AS value_before, b._ingestion_timestamp AS fetch_before,
  a.gdp_value, a._ingestion_timestamp AS fetch_after,
  b.gdp_value IS DISTINCT FROM a.gdp_value
    OR b._ingestion_timestamp IS DISTINCT FROM a._ingestion_timestamp AS corrected
FROM last_merged b JOIN newest_bronze a USING (country_code, indicator_code, year)
