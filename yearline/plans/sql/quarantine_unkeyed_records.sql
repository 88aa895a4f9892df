SELECT *,
  CASE WHEN country_code IS NULL THEN 'null_country'
    WHEN indicator_code IS NULL THEN 'null_indicator' ELSE 'null_year'
  END AS dq_flag
FROM conformed WHERE country_code IS NULL OR indicator_code IS NULL OR year IS NULL
