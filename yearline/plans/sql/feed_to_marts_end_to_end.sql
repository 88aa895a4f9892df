WITH typed AS (
  SELECT trim(record ->> '$.country.id', ' ') AS country_code,
    trim(indicator_code, ' ') AS indicator_code,
    try_cast(regexp_extract(record ->> '$.date', '^ *[+-]?[0-9]+ *$') AS INT) AS year,
    try_cast(record ->> '$.value' AS DOUBLE) AS gdp_value, fetched_at
  FROM fetched
),
merged AS (
  SELECT DISTINCT ON (country_code, indicator_code, year) * EXCLUDE (fetched_at) FROM typed
  WHERE country_code IS NOT NULL AND year IS NOT NULL ORDER BY fetched_at DESC, gdp_value DESC
)
SELECT *,
  lag(gdp_value) OVER (PARTITION BY country_code, indicator_code ORDER BY year) AS prev_year_gdp,
  (gdp_value - prev_year_gdp) / nullif(prev_year_gdp, 0) * 100 AS yoy_growth_pct
FROM merged
