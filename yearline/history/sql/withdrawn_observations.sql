WITH latest AS (
  SELECT country_code, indicator_code, _ingestion_timestamp AS latest_fetch, list(year) AS listed
  FROM keyed WHERE _ingestion_timestamp IS NOT NULL GROUP BY 1, 2, 3
  QUALIFY latest_fetch = max(latest_fetch) OVER (PARTITION BY country_code, indicator_code)
)
SELECT country_code, indicator_code, year, latest_fetch, count(*) AS stored_rows
FROM silver_observations JOIN latest USING (country_code, indicator_code)
WHERE year > list_min(listed) AND year < list_max(listed) AND NOT list_contains(listed, year)
GROUP BY 1, 2, 3, 4
