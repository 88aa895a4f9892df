SELECT CAST(make_timestamp(epoch_us(try_cast(_ingestion_timestamp AS TIMESTAMPTZ))) AS DATE)
    AS fetch_date,
  _indicator, count(*) AS row_count, count(*) - count(value) AS null_values,
  max(ingestion_timestamp) AS last_loaded
FROM bronze_records
WHERE regexp_matches(_ingestion_timestamp, 'T.*[Z+-]') AND fetch_date IS NOT NULL
GROUP BY 1, 2
