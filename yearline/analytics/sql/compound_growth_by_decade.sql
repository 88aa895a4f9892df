SELECT country_code, indicator_code, CAST(floor(year / 10) * 10 AS INT) AS decade,
  CAST(count(*) AS INT) AS observed_years, min(year) AS first_year, max(year) AS last_year,
  ((arg_max(gdp_value, year) / arg_min(gdp_value, year)) ^ (1 / (last_year - first_year)) - 1) * 100
    AS annual_growth_pct
FROM observations WHERE gdp_value > 0
GROUP BY 1, 2, 3 HAVING count(*) >= 2
