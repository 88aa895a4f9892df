SELECT a.indicator_code AS indicator_a, b.indicator_code AS indicator_b, count(*) AS point_count,
  CASE WHEN max(a.log_growth) - min(a.log_growth) >= 1e-9
    AND max(b.log_growth) - min(b.log_growth) >= 1e-9 THEN corr(a.log_growth, b.log_growth)
  END AS correlation
FROM log_growths a JOIN log_growths b USING (country_code, year)
WHERE a.indicator_code < b.indicator_code
GROUP BY 1, 2 HAVING count(*) >= 3
