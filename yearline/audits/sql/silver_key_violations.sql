WITH cleaned AS (
  SELECT trim(country_code, ' ') AS country, trim(indicator_code, ' ') AS indicator, *
  FROM silver_observations
)
SELECT country AS country_code, indicator AS indicator_code, year, count(*) AS row_count,
  count(*) FILTER (country <> country_code OR indicator <> indicator_code) AS padded_rows,
  count(DISTINCT gdp_value) AS distinct_values,
  coalesce(country, '') = '' OR coalesce(indicator, '') = '' OR year IS NULL AS incomplete_key
FROM cleaned
GROUP BY country, indicator, year HAVING row_count > 1 OR padded_rows > 0 OR incomplete_key
