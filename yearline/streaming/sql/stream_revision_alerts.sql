SELECT country_code, indicator_code, year, k._batch_id, k.gdp_value, s.gdp_value AS stored_value,
  if(k.gdp_value IS NULL, 'erased', 'moved') AS alert
FROM keyed k JOIN newest_silver s USING (country_code, indicator_code, year)
WHERE isfinite(s.gdp_value)
  AND (k.gdp_value IS NULL OR abs(k.gdp_value - s.gdp_value) * 100 > abs(s.gdp_value))
