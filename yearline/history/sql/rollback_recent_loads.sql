WITH undone AS (
  SELECT country_code, indicator_code, year, count(*) AS undone_rows
  FROM keyed WHERE ingestion_timestamp >= TIMESTAMP '2025-04-15' GROUP BY 1, 2, 3
),
restored AS (
  SELECT DISTINCT ON (country_code, indicator_code, year) *
  FROM (
    SELECT *, 'from_bronze' AS origin FROM keyed WHERE ingestion_timestamp < TIMESTAMP '2025-04-15'
    UNION ALL BY NAME
    SELECT *, 'from_silver' AS origin FROM silver_observations
  )
  ORDER BY origin, _ingestion_timestamp DESC, ingestion_timestamp DESC, gdp_value DESC
)
SELECT country_code, indicator_code, year, coalesce(origin, 'delete') AS action, gdp_value,
  _ingestion_timestamp, undone_rows
FROM undone LEFT JOIN restored USING (country_code, indicator_code, year)
