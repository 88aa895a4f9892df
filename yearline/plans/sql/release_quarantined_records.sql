WITH suggested AS (
  SELECT countryiso3code, min(country_code) AS code FROM trimmed_silver
  WHERE country_code <> '' AND countryiso3code <> ''
  GROUP BY 1 HAVING count(DISTINCT country_code) = 1
),
known_names AS (
  SELECT * REPLACE (trim(country_code, ' ') AS country_code) FROM silver_observations
  WHERE country_name IS NOT NULL
),
repaired AS (
  SELECT c.* REPLACE (code AS country_code, coalesce(c.country_name, (
    SELECT n.country_name FROM known_names n WHERE n.country_code = code
    ORDER BY (n.indicator_code = c.indicator_code AND n.year = c.year) IS TRUE DESC,
      n._ingestion_timestamp DESC, n.country_name DESC
    LIMIT 1
  )) AS country_name)
  FROM conformed c JOIN suggested USING (countryiso3code)
  WHERE c.country_code IS NULL AND indicator_code IS NOT NULL AND year IS NOT NULL
),
released AS (
  SELECT DISTINCT ON (country_code, indicator_code, year) * FROM repaired
  ORDER BY _ingestion_timestamp DESC, ingestion_timestamp DESC, gdp_value DESC,
    country_name DESC, countryiso3code DESC, indicator_name DESC, _batch_id DESC
),
stored AS (
  SELECT *, row_number() OVER () AS slot
  FROM silver_observations SEMI JOIN released USING (country_code, indicator_code, year)
),
-- Each stored row competes with the released row of its key, and wins a tie.
contenders AS (
  SELECT *, true AS is_stored FROM stored
  UNION ALL
  SELECT r.*, slot, false FROM released r LEFT JOIN stored USING (country_code, indicator_code, year)
)
SELECT DISTINCT ON (country_code, indicator_code, year, slot) * EXCLUDE (slot, is_stored)
FROM contenders
ORDER BY _ingestion_timestamp DESC, ingestion_timestamp DESC, gdp_value DESC, is_stored DESC
