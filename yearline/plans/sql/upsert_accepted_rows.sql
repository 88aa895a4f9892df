WITH accepted AS (
  SELECT DISTINCT ON (country_code, indicator_code, year) * EXCLUDE (dq_flag)
  FROM flagged_observations WHERE dq_flag = 'ok'
  ORDER BY _ingestion_timestamp DESC, ingestion_timestamp DESC, gdp_value DESC,
    country_name DESC, countryiso3code DESC, indicator_name DESC, _batch_id DESC
)
SELECT * FROM silver_observations ANTI JOIN accepted USING (country_code, indicator_code, year)
UNION ALL
SELECT s.* FROM accepted s LEFT JOIN silver_observations USING (country_code, indicator_code, year)
