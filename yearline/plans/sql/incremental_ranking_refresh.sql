WITH new_rows AS (
  SELECT * FROM silver_observations
  JOIN mart_marks ON logged_mark IS NULL OR ingestion_timestamp > logged_mark
  WHERE table_name = 'gold.gdp_by_country_year'
)
SELECT * FROM full_ranking r SEMI JOIN new_rows n ON r.year IS NOT DISTINCT FROM n.year
