WITH published AS (
  SELECT country_code, indicator_code, year, gdp_value, is_after,
    lag(gdp_value) OVER (
      PARTITION BY is_after, country_code, indicator_code
      ORDER BY year NULLS FIRST, _ingestion_timestamp NULLS FIRST, gdp_value NULLS FIRST
    ) AS prev_year_gdp
  FROM (SELECT *, false AS is_after FROM silver_observations UNION ALL SELECT *, true FROM recleaned)
)
SELECT country_code, indicator_code, year, gdp_value, prev_year_gdp,
  count(*) FILTER (NOT is_after) AS rows_before, count(*) FILTER (is_after) AS rows_after
FROM published GROUP BY 1, 2, 3, 4, 5 HAVING rows_before <> rows_after
