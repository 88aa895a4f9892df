SELECT * FROM full_ranking
WHERE (
  SELECT silver_mark > coalesce(logged_mark, '-infinity')
  FROM mart_marks WHERE table_name = 'gold.gdp_by_country_year'
)
