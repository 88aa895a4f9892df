SELECT country_code, year,
  max(gdp_value) FILTER (indicator_code = 'ECO.OUTPUT') AS total_output,
  max(gdp_value) FILTER (indicator_code = 'DEM.PEOPLE') AS people,
  max(gdp_value) FILTER (indicator_code = 'TRD.EXPORTS') AS exports,
  max(gdp_value) FILTER (indicator_code = 'TRD.IMPORTS') AS imports,
  max(gdp_value) FILTER (indicator_code = 'PRC.LEVEL') AS price_level,
  count(*) FILTER (
    indicator_code NOT IN ('ECO.OUTPUT', 'DEM.PEOPLE', 'TRD.EXPORTS', 'TRD.IMPORTS', 'PRC.LEVEL')
  ) AS other_indicators
FROM observations GROUP BY 1, 2
