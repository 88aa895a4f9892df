SELECT DISTINCT _batch_id, country, indicator, date, value FROM bronze_records
