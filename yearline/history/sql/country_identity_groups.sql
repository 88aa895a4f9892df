SELECT country_code, min(member) AS group_code, count(DISTINCT member) AS group_size
FROM linked_codes GROUP BY country_code
