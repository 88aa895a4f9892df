WITH timed AS (
  SELECT *, epoch_us(try_cast(_ingestion_timestamp AS TIMESTAMPTZ)) AS micros
  FROM keyed WHERE regexp_matches(_ingestion_timestamp, 'T.*[Z+-]')
)
SELECT country_code, indicator_code, year, max(_ingestion_timestamp) AS latest_by_text,
  last(_ingestion_timestamp ORDER BY micros, _ingestion_timestamp) AS latest_by_instant,
  max(micros) - arg_max(micros, _ingestion_timestamp) AS gap_micros
FROM timed WHERE micros IS NOT NULL
GROUP BY 1, 2, 3 HAVING gap_micros > 0
