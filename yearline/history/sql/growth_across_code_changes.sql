WITH members AS (
  SELECT country_code AS reported_as, min(member) AS group_code FROM linked_codes GROUP BY 1
),
stitched AS (
  SELECT DISTINCT ON (group_code, indicator_code, year) *
  FROM (SELECT * REPLACE (trim(indicator_code, ' ') AS indicator_code) FROM silver_observations)
  JOIN members ON trim(country_code, ' ') = reported_as
  WHERE isfinite(gdp_value) AND indicator_code IS NOT NULL AND year IS NOT NULL
  ORDER BY _ingestion_timestamp DESC, ingestion_timestamp DESC, gdp_value DESC, reported_as DESC
)
SELECT s.group_code, s.indicator_code, s.year, s.gdp_value, b.gdp_value AS prev_year_gdp,
  (s.gdp_value - b.gdp_value) / nullif(b.gdp_value, 0) * 100 AS yoy_growth_pct, s.reported_as
FROM stitched s LEFT JOIN stitched b ON s.group_code = b.group_code
  AND s.indicator_code = b.indicator_code AND s.year = CAST(b.year AS BIGINT) + 1
