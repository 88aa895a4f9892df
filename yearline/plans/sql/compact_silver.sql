SELECT l.*, count(*) AS source_rows
FROM latest_trimmed l JOIN trimmed_silver t
  ON l.country_code IS NOT DISTINCT FROM t.country_code
  AND l.indicator_code IS NOT DISTINCT FROM t.indicator_code AND l.year IS NOT DISTINCT FROM t.year
GROUP BY ALL
