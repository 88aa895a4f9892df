WITH new_rows AS (
  SELECT * FROM silver_observations
  JOIN mart_marks ON logged_mark IS NULL OR ingestion_timestamp > logged_mark
  WHERE table_name = 'gold.gdp_yoy_growth'
)
SELECT country_code, indicator_code, year, gdp_value, prev_year_gdp, yoy_growth_pct
FROM full_growth g SEMI JOIN new_rows n
  ON g.country_code IS NOT DISTINCT FROM n.country_code
  AND g.indicator_code IS NOT DISTINCT FROM n.indicator_code
