WITH broken AS (
  SELECT _batch_id, date, value, nullif(trim(countryiso3code, ' '), '') AS countryiso3code
  FROM parsed WHERE nullif(trim(country_id, ' '), '') IS NULL
),
known AS (
  SELECT trim(countryiso3code, ' ') AS second_code, list(DISTINCT trim(country_code, ' ')) AS codes
  FROM silver_observations WHERE trim(country_code, ' ') <> '' GROUP BY 1
)
SELECT broken.*, coalesce(len(codes), 0) AS candidates,
  CASE WHEN len(codes) = 1 THEN codes[1] END AS country_code
FROM broken LEFT JOIN known ON countryiso3code = second_code
