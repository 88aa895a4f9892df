SELECT batch_id, CAST(sum(attempts) AS BIGINT) AS response_count,
  count(*) FILTER (good) AS good_pages,
  CAST(coalesce(sum(record_count), 0) AS BIGINT) AS record_count,
  max(pages) AS declared_pages, max(total) AS declared_total,
  coalesce(
    list(page ORDER BY page) FILTER (good) = generate_series(1, max(pages))
    AND sum(record_count) = max(total), false
  ) AS is_complete
FROM answers GROUP BY batch_id
