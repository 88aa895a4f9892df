WITH vintages AS (
  SELECT DISTINCT CAST(date_trunc('month', ingestion_timestamp) AS DATE) AS vintage
  FROM bronze_records
)
SELECT DISTINCT ON (vintage, country_code, indicator_code, year)
  vintage, country_code, indicator_code, year, gdp_value, _ingestion_timestamp
FROM vintages JOIN keyed ON load_month <= vintage
ORDER BY _ingestion_timestamp DESC, ingestion_timestamp DESC, gdp_value DESC
