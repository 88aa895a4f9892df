WITH sent AS (
  SELECT trim(country_id, ' ') AS country_code,
    trim(coalesce(_indicator, indicator_id), ' ') AS indicator_code, year, note,
    try_cast(regexp_extract(decimal, '^ *[+-]?[0-9]+ *$') AS INT) AS display_digits,
    _ingestion_timestamp, ingestion_timestamp
  FROM (FROM parsed UNION ALL BY NAME SELECT NULL::VARCHAR AS note)
),
digits AS (
  SELECT DISTINCT ON (country_code, indicator_code, year) * FROM sent WHERE display_digits IS NOT NULL
  ORDER BY _ingestion_timestamp DESC, ingestion_timestamp DESC, display_digits DESC
),
notes AS (
  SELECT DISTINCT ON (country_code, indicator_code, year) * FROM sent WHERE note IS NOT NULL
  ORDER BY _ingestion_timestamp DESC, ingestion_timestamp DESC, note DESC
)
SELECT s.*, digits.display_digits, notes.note
FROM silver_observations s
LEFT JOIN digits USING (country_code, indicator_code, year)
LEFT JOIN notes USING (country_code, indicator_code, year)
