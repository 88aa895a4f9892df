SELECT *, lag(year) OVER series AS previous_year, lag(gdp_value) OVER series AS previous_value,
  CASE WHEN gdp_value > 0 AND previous_value > 0
    THEN ((gdp_value / previous_value) ^ (1 / (CAST(year AS BIGINT) - previous_year)) - 1) * 100
  END AS annual_growth_pct
FROM observations WHERE year <= 2024
WINDOW series AS (PARTITION BY country_code, indicator_code ORDER BY year)
QUALIFY year = max(year) OVER (PARTITION BY country_code, indicator_code)
