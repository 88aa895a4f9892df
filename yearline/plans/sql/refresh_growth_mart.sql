SELECT * FROM full_growth
WHERE (
  SELECT silver_mark > coalesce(logged_mark, '-infinity')
  FROM mart_marks WHERE table_name = 'gold.gdp_yoy_growth'
)
