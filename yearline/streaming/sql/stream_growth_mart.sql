SELECT country_code, indicator_code, year, gdp_value,
  lag(gdp_value) OVER (PARTITION BY country_code, indicator_code ORDER BY year) AS prev_year_gdp,
  (gdp_value - prev_year_gdp) / nullif(prev_year_gdp, 0) * 100 AS yoy_growth_pct
FROM newest_bronze
