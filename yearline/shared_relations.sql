-- Relations that the SQL definitions of several queries build on.
WITH RECURSIVE
-- Every bronze row with its JSON members and numbers read; no text is trimmed yet.
parsed AS (
  SELECT *,
    CASE WHEN json_valid(country) THEN country ->> '$.id' END AS country_id,
    CASE WHEN json_valid(country) THEN country ->> '$.value' END AS country_label,
    CASE WHEN json_valid(indicator) THEN indicator ->> '$.id' END AS indicator_id,
    CASE WHEN json_valid(indicator) THEN indicator ->> '$.value' END AS indicator_label,
    CASE WHEN regexp_full_match(date, ' *[+-]?[0-9]+ *') THEN try_cast(date AS INT) END AS year,
    CASE WHEN regexp_full_match(
      value, ' *([+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|Infinity)|NaN) *'
    ) THEN try_cast(trim(value, ' ') AS DOUBLE) END AS number
  FROM bronze_records
),
-- Every bronze row in the ten silver columns.
conformed AS (
  SELECT trim(country_id, ' ') AS country_code, trim(country_label, ' ') AS country_name,
    trim(countryiso3code, ' ') AS countryiso3code,
    trim(coalesce(_indicator, indicator_id), ' ') AS indicator_code,
    trim(indicator_label, ' ') AS indicator_name, year, number AS gdp_value,
    trim(_batch_id, ' ') AS _batch_id, trim(_ingestion_timestamp, ' ') AS _ingestion_timestamp,
    ingestion_timestamp
  FROM parsed
),
-- The bronze rows with a complete key.
keyed AS (
  SELECT trim(country_id, ' ') AS country_code,
    trim(coalesce(_indicator, indicator_id), ' ') AS indicator_code, year,
    CASE WHEN isfinite(number) THEN number END AS gdp_value,
    _ingestion_timestamp, ingestion_timestamp, _batch_id,
    CAST(date_trunc('month', ingestion_timestamp) AS DATE) AS load_month
  FROM parsed
  WHERE country_id IS NOT NULL AND coalesce(_indicator, indicator_id) IS NOT NULL
    AND year IS NOT NULL
),
newest_bronze AS (
  SELECT DISTINCT ON (country_code, indicator_code, year) * FROM keyed
  ORDER BY _ingestion_timestamp DESC, ingestion_timestamp DESC, gdp_value DESC
),
newest_silver AS (
  SELECT DISTINCT ON (country_code, indicator_code, year) * FROM silver_observations
  ORDER BY _ingestion_timestamp DESC, ingestion_timestamp DESC, gdp_value DESC
),
trimmed_silver AS (
  SELECT trim(country_code, ' ') AS country_code, trim(country_name, ' ') AS country_name,
    trim(countryiso3code, ' ') AS countryiso3code, trim(indicator_code, ' ') AS indicator_code,
    trim(indicator_name, ' ') AS indicator_name, year, gdp_value, trim(_batch_id, ' ') AS _batch_id,
    trim(_ingestion_timestamp, ' ') AS _ingestion_timestamp, ingestion_timestamp
  FROM silver_observations
),
-- One whole row per key of trimmed silver and of conformed bronze. Nulls sort last.
latest_trimmed AS (
  SELECT DISTINCT ON (country_code, indicator_code, year) * FROM trimmed_silver
  ORDER BY _ingestion_timestamp DESC, ingestion_timestamp DESC, gdp_value DESC,
    country_name DESC, countryiso3code DESC, indicator_name DESC, _batch_id DESC
),
latest_conformed AS (
  SELECT DISTINCT ON (country_code, indicator_code, year) * FROM conformed
  ORDER BY _ingestion_timestamp DESC, ingestion_timestamp DESC, gdp_value DESC,
    country_name DESC, countryiso3code DESC, indicator_name DESC, _batch_id DESC
),
-- Silver after latest_trimmed is merged into it: unmatched rows, then updated and inserted ones.
recleaned AS (
  SELECT * FROM silver_observations
  ANTI JOIN latest_trimmed USING (country_code, indicator_code, year)
  UNION ALL
  SELECT s.* FROM latest_trimmed s
  LEFT JOIN silver_observations USING (country_code, indicator_code, year)
),
code_pairs AS (
  SELECT country_code, nullif(countryiso3code, '') AS second_code
  FROM (FROM conformed UNION ALL FROM trimmed_silver) WHERE country_code <> '' GROUP BY 1, 2
),
-- Each country code with every member that a chain of shared second codes leads to.
linked_codes AS (
  SELECT country_code, country_code AS member FROM code_pairs
  UNION
  SELECT l.country_code, b.country_code
  FROM linked_codes l JOIN code_pairs a ON a.country_code = l.member
  JOIN code_pairs b USING (second_code)
),
observations AS (
  SELECT DISTINCT ON (country_code, indicator_code, year)
    country_code, indicator_code, year, gdp_value
  FROM silver_observations
  WHERE isfinite(gdp_value)
    AND country_code IS NOT NULL AND indicator_code IS NOT NULL AND year IS NOT NULL
  ORDER BY _ingestion_timestamp DESC, gdp_value DESC
),
-- Observations with the base observed exactly one year earlier.
steps AS (
  SELECT o.*, b.gdp_value AS base
  FROM observations o JOIN observations b
    ON o.country_code = b.country_code AND o.indicator_code = b.indicator_code
    AND o.year = CAST(b.year AS BIGINT) + 1
),
rates AS (SELECT *, (gdp_value - base) / base * 100 AS growth_pct FROM steps WHERE base <> 0),
log_growths AS (
  SELECT *, ln(gdp_value) - ln(base) AS log_growth FROM steps WHERE gdp_value > 0 AND base > 0
),
full_ranking AS (
  SELECT country_code, country_name, countryiso3code, year, sum(gdp_value) AS gdp_value,
    CAST(rank() OVER (PARTITION BY year ORDER BY sum(gdp_value) DESC) AS INT) AS gdp_rank_in_year
  FROM silver_observations GROUP BY 1, 2, 3, 4
),
full_growth AS (
  SELECT country_code, country_name, countryiso3code, indicator_code, indicator_name, year,
    gdp_value, lag(gdp_value) OVER series AS prev_year_gdp,
    (gdp_value - prev_year_gdp) / nullif(prev_year_gdp, 0) * 100 AS yoy_growth_pct
  FROM silver_observations
  WINDOW series AS (
    PARTITION BY country_code, indicator_code
    ORDER BY year NULLS FIRST, _ingestion_timestamp NULLS FIRST, gdp_value NULLS FIRST,
      country_name NULLS FIRST, countryiso3code NULLS FIRST, indicator_name NULLS FIRST
  )
),
-- The mark of every logged mart and of the two that this library builds.
mart_marks AS (
  SELECT table_name, (SELECT max(ingestion_timestamp) FROM silver_observations) AS silver_mark,
    max(silver_max_last_updated) AS logged_mark
  FROM (
    FROM refresh_log UNION ALL BY NAME
    SELECT unnest(['gold.gdp_by_country_year', 'gold.gdp_yoy_growth']) AS table_name
  )
  GROUP BY table_name
),
responses AS (
  SELECT *, CASE WHEN json_valid(body) THEN body END AS document,
    coalesce(
      http_status < 400 AND json_array_length(document) = 2
      AND json_type(document, '$[0]') = 'OBJECT' AND json_type(document, '$[1]') = 'ARRAY', false
    ) AS good
  FROM feed_pages
),
-- The response that counts for each page.
answers AS (
  SELECT DISTINCT ON (batch_id, page) *, count(*) OVER (PARTITION BY batch_id, page) AS attempts,
    CASE WHEN good THEN try_cast(document ->> '$[0].total' AS BIGINT) END AS total,
    CASE WHEN good THEN try_cast(document ->> '$[0].pages' AS BIGINT) END AS pages,
    CASE WHEN good THEN CAST(json_array_length(document, '$[1]') AS BIGINT) END AS record_count
  FROM responses ORDER BY good DESC, response_id DESC
),
-- The records of the fetches without a failed page.
fetched AS (
  SELECT batch_id, fetched_at, indicator_code, unnest(json_extract(document, '$[1][*]')) AS record
  FROM answers WHERE batch_id NOT IN (SELECT batch_id FROM answers WHERE NOT good)
),
-- Every landed line; record is null unless the line is one well-formed JSON object.
landed AS (
  SELECT *, trim(line, ' ') = '' AS blank,
    CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*\{') THEN line END AS record
  FROM landing_lines
)
