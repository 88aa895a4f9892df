SELECT DISTINCT ON (o.country_code, o.year)
  o.country_code, o.year, o.gdp_value AS total_output, p.gdp_value AS people, p.year AS people_year,
  o.gdp_value / p.gdp_value AS per_person, per_person * 100 / l.gdp_value AS real_per_person
FROM observations o
LEFT JOIN observations p ON p.country_code = o.country_code AND p.indicator_code = 'DEM.PEOPLE'
  AND p.gdp_value > 0 AND CAST(o.year AS BIGINT) - p.year BETWEEN 0 AND 5
LEFT JOIN observations l ON l.country_code = o.country_code AND l.indicator_code = 'PRC.LEVEL'
  AND l.gdp_value > 0 AND l.year = o.year
WHERE o.indicator_code = 'ECO.OUTPUT'
ORDER BY p.year DESC
