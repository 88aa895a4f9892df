WITH fetches AS (
  SELECT batch_id, max(pages) AS announced_pages, max(total) AS announced_records,
    NOT bool_and(good) AS failed, CAST(sum(record_count) AS BIGINT) AS sent,
    list(CAST(page AS BIGINT)) AS requested, coalesce(list(page) FILTER (good), []) AS answered
  FROM answers GROUP BY batch_id
)
SELECT batch_id, announced_pages, announced_records, if(failed, 0, sent) AS bronze_rows,
  coalesce(array_to_string(list_sort(list_filter(
    list_distinct(requested || generate_series(1, coalesce(announced_pages, 0))),
    lambda number: NOT list_contains(answered, number)
  )), ','), '') AS missing_pages,
  CASE
    WHEN failed THEN 'failed'
    WHEN announced_pages IS NULL OR announced_records IS NULL THEN 'unannounced'
    WHEN missing_pages <> '' OR sent < announced_records THEN 'short'
    WHEN sent > announced_records THEN 'surplus'
    ELSE 'whole'
  END AS outcome
FROM fetches
