WITH seen AS (
  SELECT run, max(ingestion_timestamp) AS mark, count(present) AS row_count,
    count(DISTINCT (country_code, country_name, countryiso3code, year)) FILTER (present) AS totals
  FROM (VALUES (1), (2), (3)) AS runs (run)
  LEFT JOIN (SELECT *, true AS present FROM silver_observations)
    ON run > 1 OR ingestion_timestamp < TIMESTAMP '2024-12-15'
  GROUP BY run
),
decided AS (
  SELECT *, greatest(logged_mark, lag(mark) OVER (PARTITION BY table_name ORDER BY run)) AS before,
    coalesce(mark > coalesce(before, '-infinity'), false) AS rebuilt
  FROM (SELECT *, unnest(['gold.gdp_by_country_year', 'gold.gdp_yoy_growth']) AS table_name FROM seen)
  JOIN mart_marks USING (table_name)
)
SELECT run, table_name, mark AS silver_mark, before AS logged_mark, rebuilt,
  (SELECT count(*) FROM refresh_log l WHERE l.table_name = d.table_name)
    + count(*) FILTER (rebuilt) OVER so_far AS log_rows,
  max(if(table_name = 'gold.gdp_yoy_growth', row_count, totals)) FILTER (rebuilt) OVER so_far
    AS mart_rows
FROM decided d
WINDOW so_far AS (PARTITION BY table_name ORDER BY run)
