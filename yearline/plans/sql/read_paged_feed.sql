SELECT batch_id, CAST(page AS INT) AS page,
  CASE WHEN response_id IS NULL THEN 'missing' WHEN http_status IS NULL THEN 'timeout'
    WHEN http_status >= 400 THEN 'http_error' WHEN NOT good THEN 'bad_body' ELSE 'ok'
  END AS outcome,
  coalesce(attempts, 0) AS attempts, total, pages, record_count
FROM (
  SELECT batch_id, 1 AS page FROM feed_pages
  UNION
  SELECT batch_id, unnest(generate_series(2, pages)) FROM answers WHERE page = 1
) LEFT JOIN answers USING (batch_id, page)
