WITH ranking AS (
  SELECT country_code, country_name, countryiso3code, year, sum(gdp_value) AS gdp_value,
    CAST(rank() OVER (PARTITION BY year ORDER BY sum(gdp_value) DESC) AS INT) AS gdp_rank_in_year
  FROM silver_observations WHERE indicator_code = 'ECO.OUTPUT' GROUP BY 1, 2, 3, 4
)
SELECT row_number() OVER (
    ORDER BY year NULLS FIRST, gdp_rank_in_year,
      country_code NULLS FIRST, country_name NULLS FIRST, countryiso3code NULLS FIRST
  ) AS position, *
FROM ranking
