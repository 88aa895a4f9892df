WITH spans AS (
  SELECT country_code, indicator_code, min(year) AS first_year, max(year) AS last_year,
    count(DISTINCT year) AS stored_years,
    count(DISTINCT year) FILTER (isfinite(gdp_value)) AS valued_years,
    CAST(last_year AS BIGINT) - first_year + 1 - stored_years AS absent_years,
    list_sort(list_concat(
      list(year) FILTER (isfinite(gdp_value)),
      [CAST(first_year AS BIGINT) - 1, CAST(last_year AS BIGINT) + 1]
    )) AS posts
  FROM silver_observations
  WHERE country_code IS NOT NULL AND indicator_code IS NOT NULL AND year IS NOT NULL
  GROUP BY 1, 2
)
SELECT * EXCLUDE (posts),
  list_max([posts[i + 1] - posts[i] - 1 FOR i IN range(1, len(posts))]) AS longest_gap
FROM spans
