WITH fits AS (
  SELECT country_code, indicator_code, CAST(count(*) AS INT) AS fitted_years,
    regr_slope(ln(gdp_value), year) AS slope, regr_intercept(ln(gdp_value), year) AS intercept
  FROM observations WHERE gdp_value > 0 AND year BETWEEN 2014 AND 2023
  GROUP BY 1, 2 HAVING count(*) >= 5
)
SELECT country_code, indicator_code, year, fitted_years, exp(slope) AS yearly_factor,
  exp(intercept + slope * year) AS forecast
FROM (SELECT *, unnest([2024, 2025, 2026]) AS year FROM fits)
