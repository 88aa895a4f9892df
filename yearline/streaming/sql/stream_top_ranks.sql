SELECT country_code, indicator_code, year, gdp_value,
  CAST(rank() OVER (PARTITION BY indicator_code, year ORDER BY gdp_value DESC) AS INT)
    AS rank_in_year
FROM newest_bronze WHERE gdp_value IS NOT NULL
QUALIFY rank_in_year <= 10
