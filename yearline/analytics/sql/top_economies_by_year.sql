SELECT year, country_code, gdp_value, CAST(rank() OVER downwards AS INT) AS rank_in_year,
  gdp_value / sum(gdp_value) OVER (PARTITION BY year) * 100 AS share_pct,
  sum(gdp_value) OVER downwards / sum(gdp_value) OVER (PARTITION BY year) * 100
    AS cumulative_share_pct
FROM observations WHERE indicator_code = 'ECO.OUTPUT' AND gdp_value > 0
WINDOW downwards AS (PARTITION BY year ORDER BY gdp_value DESC)
QUALIFY rank_in_year <= 10
