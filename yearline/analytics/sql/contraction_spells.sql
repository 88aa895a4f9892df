WITH falls AS (
  SELECT *, year - row_number() OVER (PARTITION BY country_code, indicator_code ORDER BY year) AS run
  FROM steps WHERE gdp_value < base
),
spells AS (
  SELECT country_code, indicator_code, min(year) AS start_year, max(year) AS end_year,
    arg_min(base, year) AS peak_value, arg_max(gdp_value, year) AS trough_value
  FROM falls GROUP BY country_code, indicator_code, run
)
SELECT *,
  CASE WHEN peak_value > 0 THEN (peak_value - trough_value) / peak_value * 100 END AS depth_pct,
  (
    SELECT min(year) FROM observations o
    WHERE o.country_code = s.country_code AND o.indicator_code = s.indicator_code
      AND year > end_year AND gdp_value >= peak_value
  ) AS recovery_year
FROM spells s
