WITH merged AS (
  SELECT country_code, indicator_code, year,
    CASE WHEN isfinite(s.gdp_value) THEN s.gdp_value END AS stored,
    if(b.year IS NULL, stored, b.gdp_value) AS updated
  FROM newest_bronze b FULL JOIN newest_silver s USING (country_code, indicator_code, year)
)
SELECT country_code, indicator_code, year,
  CASE WHEN stored IS NOT NULL
    THEN CAST(rank() OVER (PARTITION BY indicator_code, year ORDER BY stored DESC) AS INT)
  END AS rank_before,
  CASE WHEN updated IS NOT NULL
    THEN CAST(rank() OVER (PARTITION BY indicator_code, year ORDER BY updated DESC) AS INT)
  END AS rank_after
FROM merged WHERE country_code IS NOT NULL AND indicator_code IS NOT NULL AND year IS NOT NULL
QUALIFY rank_before IS DISTINCT FROM rank_after
