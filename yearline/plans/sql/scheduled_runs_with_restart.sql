WITH arrivals AS (
  SELECT dense_rank() OVER (ORDER BY date_trunc('month', landed_at)) AS first_run, blank,
    trim(record ->> '$.country.id', ' ') AS country_code,
    trim(coalesce(record ->> '$._indicator', record ->> '$.indicator.id'), ' ') AS indicator_code,
    try_cast(regexp_extract(record ->> '$.date', '^ *[+-]?[0-9]+ *$') AS INT) AS year,
    country_code IS NOT NULL AND indicator_code IS NOT NULL AND year IS NOT NULL AS complete
  FROM landed
),
runs AS (SELECT unnest(generate_series(1, coalesce(max(first_run), 0) + 1)) AS run FROM arrivals)
SELECT CAST(run AS INT) AS run, count(*) FILTER (NOT blank) AS bronze_rows,
  count(*) FILTER (NOT blank AND NOT complete) AS quarantine_rows,
  count(DISTINCT (country_code, indicator_code, year)) FILTER (complete) AS silver_rows,
  silver_rows AS growth_rows, 2 * count(DISTINCT first_run) FILTER (complete) AS log_rows
FROM runs LEFT JOIN arrivals ON first_run <= run
GROUP BY run
