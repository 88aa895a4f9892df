WITH guide AS (
  SELECT country_code, year, log_growth AS x FROM log_growths WHERE indicator_code = 'ECO.OUTPUT'
),
fits AS (
  SELECT indicator_code, count(*) AS training_rows,
    regr_slope(log_growth, x) AS slope, regr_intercept(log_growth, x) AS intercept
  FROM log_growths JOIN guide USING (country_code, year) WHERE indicator_code <> 'ECO.OUTPUT'
  GROUP BY 1 HAVING count(*) >= 10 AND max(x) - min(x) >= 1e-9
)
SELECT country_code, indicator_code, guide.year, training_rows,
  gdp_value * exp(intercept + slope * x) AS estimate
FROM (SELECT * REPLACE (CAST(year AS BIGINT) + 1 AS year) FROM observations WHERE gdp_value > 0)
ANTI JOIN observations USING (country_code, indicator_code, year)
JOIN guide USING (country_code, year)
JOIN fits USING (indicator_code)
