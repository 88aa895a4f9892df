SELECT country_code, indicator_code, year, count(*) OVER matches AS matched_countries,
  (gdp_value - base) / sum(base) OVER matches * 100 AS contribution_pct,
  sum(gdp_value - base) OVER matches / sum(base) OVER matches * 100 AS total_growth_pct
FROM steps WHERE gdp_value > 0 AND base > 0
WINDOW matches AS (PARTITION BY indicator_code, year)
