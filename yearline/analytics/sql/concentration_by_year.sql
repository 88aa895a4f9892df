WITH placed AS (
  SELECT *, row_number() OVER downwards AS place, count(*) OVER whole AS n,
    sum(gdp_value) OVER whole AS total,
    sum(gdp_value) OVER downwards - count(*) OVER downwards * gdp_value AS shortfall
  FROM observations WHERE gdp_value > 0
  WINDOW whole AS (PARTITION BY indicator_code, year),
    downwards AS (PARTITION BY indicator_code, year ORDER BY gdp_value DESC)
)
SELECT indicator_code, year, count(*) AS country_count, sum(gdp_value) AS total,
  sum(shortfall / (n * total)) AS gini, sum((gdp_value / total) ^ 2) AS herfindahl,
  sum(gdp_value / total) FILTER (place <= (n + 9) // 10) AS top_tenth_share
FROM placed GROUP BY indicator_code, year
