WITH cleaned AS (
  SELECT nullif(trim(country_id, ' '), '') AS country_code,
    nullif(trim(country_label, ' '), '') AS name, nullif(trim(countryiso3code, ' '), '') AS code,
    _ingestion_timestamp AS fetched_at
  FROM parsed
)
SELECT country_code,
  first(name ORDER BY fetched_at DESC, name DESC) FILTER (name IS NOT NULL) AS country_name,
  first(code ORDER BY fetched_at DESC, code DESC) FILTER (code IS NOT NULL) AS countryiso3code,
  count(DISTINCT name) AS name_variants, count(DISTINCT code) AS code_variants, count(*) AS row_count
FROM cleaned WHERE country_code IS NOT NULL GROUP BY country_code
