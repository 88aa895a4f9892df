SELECT country_code, indicator_code, year, growth_pct,
  CAST(count(*) OVER decade AS INT) AS rate_count, avg(growth_pct) OVER decade AS mean_growth_pct,
  CASE WHEN rate_count >= 3 THEN stddev_samp(growth_pct) OVER decade END AS volatility
FROM rates
WINDOW decade AS (PARTITION BY country_code, indicator_code ORDER BY year RANGE 9 PRECEDING)
