SELECT country_code, indicator_code, year, gdp_value, _ingestion_timestamp, ingestion_timestamp
FROM newest_bronze
