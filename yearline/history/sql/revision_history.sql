WITH fetches AS (
  SELECT country_code, indicator_code, year, _ingestion_timestamp AS fetched_at,
    max(gdp_value) AS gdp_value
  FROM keyed WHERE _ingestion_timestamp IS NOT NULL GROUP BY 1, 2, 3, 4
),
marked AS (
  SELECT *, row_number() OVER w = 1 OR gdp_value IS DISTINCT FROM lag(gdp_value) OVER w AS opens
  FROM fetches WINDOW w AS (PARTITION BY country_code, indicator_code, year ORDER BY fetched_at)
),
numbered AS (
  SELECT *, CAST(count(*) FILTER (opens) OVER w AS INT) AS version
  FROM marked WINDOW w AS (PARTITION BY country_code, indicator_code, year ORDER BY fetched_at)
)
SELECT country_code, indicator_code, year, version, gdp_value, min(fetched_at) AS valid_from,
  lead(min(fetched_at)) OVER (PARTITION BY country_code, indicator_code, year ORDER BY version)
    AS valid_to,
  count(*) AS fetch_count
FROM numbered GROUP BY 1, 2, 3, 4, 5
