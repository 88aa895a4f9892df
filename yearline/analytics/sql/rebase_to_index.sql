WITH bases AS (
  SELECT DISTINCT ON (country_code, indicator_code) * FROM observations
  WHERE gdp_value > 0 ORDER BY abs(CAST(year AS BIGINT) - 2015), year
)
SELECT country_code, indicator_code, o.year, b.year AS base_year,
  o.gdp_value / b.gdp_value * 100 AS index_value
FROM observations o LEFT JOIN bases b USING (country_code, indicator_code)
