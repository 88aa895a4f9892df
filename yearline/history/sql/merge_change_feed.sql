SELECT country_code, indicator_code, year,
  CASE WHEN s.year IS NULL THEN 'insert'
    WHEN b.gdp_value IS NOT DISTINCT FROM s.gdp_value THEN 'unchanged'
    WHEN b.gdp_value IS NULL THEN 'nulled' WHEN s.gdp_value IS NULL THEN 'filled' ELSE 'revised'
  END AS change_type,
  s.gdp_value AS old_value, b.gdp_value AS new_value,
  coalesce(b._ingestion_timestamp < s._ingestion_timestamp, false) AS older_than_stored
FROM newest_bronze b LEFT JOIN newest_silver s USING (country_code, indicator_code, year)
