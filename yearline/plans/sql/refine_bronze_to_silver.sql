SELECT * FROM recleaned ANTI JOIN latest_conformed USING (country_code, indicator_code, year)
UNION ALL
SELECT s.* FROM latest_conformed s LEFT JOIN recleaned USING (country_code, indicator_code, year)
