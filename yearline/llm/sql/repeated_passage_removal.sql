WITH
split AS (
  SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
places AS (
  SELECT doc_id, unnest(range(1, len(words) + 1)) AS place, unnest(words) AS word,
    unnest(list_transform(range(1, len(words) - 33), lambda i: array_to_string(words[i:i + 34], ' '))) AS passage
  FROM split),
repeats AS (
  SELECT *, passage IS NOT NULL AND count(*) OVER (PARTITION BY passage) > 1 AS starts_repeat FROM places),
coverage AS (
  SELECT *, bool_or(starts_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS removed
  FROM repeats)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
  sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN coverage USING (doc_id) GROUP BY doc_id
