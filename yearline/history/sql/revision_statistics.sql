WITH ends AS (
  SELECT indicator_code, year,
    first(gdp_value ORDER BY _ingestion_timestamp, gdp_value DESC) AS opening,
    first(gdp_value ORDER BY _ingestion_timestamp DESC, gdp_value DESC) AS closing,
    nullif(abs(closing - opening), 0) / nullif(abs(opening), 0) * 100 AS revision_pct
  FROM keyed WHERE gdp_value IS NOT NULL AND _ingestion_timestamp IS NOT NULL
  GROUP BY country_code, indicator_code, year
)
SELECT indicator_code, year, count(*) AS key_count,
  count(*) FILTER (closing <> opening) AS revised_keys,
  count(*) FILTER (closing > opening) AS upward_keys,
  avg(revision_pct) AS mean_revision_pct, max(revision_pct) AS max_revision_pct
FROM ends GROUP BY 1, 2
