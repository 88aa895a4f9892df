SELECT record ->> '$.country.id' AS country_id, record ->> '$.country.value' AS country_name,
  record ->> '$.indicator.id' AS indicator_id, record ->> '$.countryiso3code' AS countryiso3code,
  record ->> '$.date' AS date, try_cast(record ->> '$.value' AS DOUBLE) AS value,
  record ->> '$.decimal' AS decimal, record ->> '$.note' AS note,
  fetched_at AS _ingestion_timestamp, 'stats_api' AS _source, indicator_code AS _indicator,
  batch_id AS _batch_id
FROM fetched
