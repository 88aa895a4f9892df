WITH ranked AS (
  SELECT country_code, indicator_code, year,
    CAST(rank() OVER (PARTITION BY indicator_code, year ORDER BY gdp_value DESC) AS INT)
      AS rank_in_year
  FROM observations
)
SELECT *, max(rank_in_year) OVER (series RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING) AS previous_rank,
  previous_rank - rank_in_year AS places_gained, min(rank_in_year) OVER series AS best_rank_so_far
FROM ranked
WINDOW series AS (PARTITION BY country_code, indicator_code ORDER BY CAST(year AS BIGINT))
