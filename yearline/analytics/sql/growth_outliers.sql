WITH typical AS (
  SELECT indicator_code, year, median(growth_pct) AS median_pct, mad(growth_pct) AS spread
  FROM rates GROUP BY 1, 2 HAVING count(*) >= 5 AND spread >= 1e-9
)
SELECT country_code, indicator_code, year, growth_pct, median_pct,
  (growth_pct - median_pct) / (1.4826 * spread) AS score
FROM rates JOIN typical USING (indicator_code, year)
WHERE abs(score) > 3.5
