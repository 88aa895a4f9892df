SELECT country_code, indicator_code, year, gdp_value,
  CAST(rank() OVER (PARTITION BY indicator_code, year ORDER BY gdp_value DESC) AS INT)
    AS rank_in_year,
  count(*) OVER (PARTITION BY indicator_code, year) AS rows_in_year
FROM silver_observations
