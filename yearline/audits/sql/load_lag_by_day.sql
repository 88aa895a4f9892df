WITH lags AS (
  SELECT CAST(ingestion_timestamp AS DATE) AS load_date,
    CASE WHEN regexp_matches(_ingestion_timestamp, 'T.*[Z+-]')
      THEN epoch_us(ingestion_timestamp) - epoch_us(try_cast(_ingestion_timestamp AS TIMESTAMPTZ))
    END AS micros,
    micros // 1000000 - CAST(micros % 1000000 < 0 AS INT) AS seconds
  FROM bronze_records
)
SELECT load_date, count(*) AS row_count, count(*) - count(seconds) AS undated_rows,
  count(*) FILTER (seconds > 172800) AS late_rows,
  list(seconds ORDER BY seconds)[(count(seconds) + 1) // 2] AS median_lag,
  list(seconds ORDER BY seconds)[(95 * count(seconds) + 99) // 100] AS p95_lag,
  max(seconds) AS max_lag
FROM lags GROUP BY load_date
