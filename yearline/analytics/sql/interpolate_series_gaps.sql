WITH gaps AS (
  SELECT *, CAST(lead(year) OVER series AS BIGINT) - year AS span,
    lead(gdp_value) OVER series - gdp_value AS rise
  FROM observations
  WINDOW series AS (PARTITION BY country_code, indicator_code ORDER BY year)
)
SELECT *, false AS is_filled FROM observations
UNION ALL
SELECT country_code, indicator_code, CAST(year + step AS INT), gdp_value + rise * step / span, true
FROM (SELECT *, unnest(range(1, span)) AS step FROM gaps WHERE span <= 6)
