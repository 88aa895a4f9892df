SELECT _batch_id, count(*) AS row_count, count(value) AS value_count,
  count(decimal) AS decimal_count, count(unit) AS unit_count, max(_ingestion_timestamp) AS last_fetch
FROM (
  FROM bronze_records
  UNION ALL BY NAME
  SELECT batch_id AS _batch_id, fetched_at AS _ingestion_timestamp, record ->> '$.value' AS value,
    record ->> '$.decimal' AS decimal, record ->> '$.unit' AS unit
  FROM fetched
)
GROUP BY _batch_id
