WITH
split AS (
  SELECT doc_id, coalesce(text, '') AS body,
    regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
    list_filter(string_split(body, chr(10)), lambda x: regexp_matches(x, '[^\x20\x09-\x0D]')) AS lines
  FROM documents),
places AS (
  SELECT doc_id, unnest(range(1, len(words) + 1)) AS place, unnest(words) AS word,
    unnest(list_transform(range(1, len(words) - 6), lambda i: array_to_string(words[i:i + 7], ' '))) AS short,
    unnest(list_transform(range(1, len(words) - 199), lambda i: hash(words[i:i + 200]))) AS long
  FROM split),
repeats AS (
  SELECT *, short IS NOT NULL AND count(*) OVER (PARTITION BY doc_id, short) > 1 AS starts_repeat,
    long IS NOT NULL AND count(*) OVER (PARTITION BY doc_id, short, long) > 1 AS starts_long_repeat
  FROM places),
coverage AS (
  SELECT *, bool_or(starts_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 7 PRECEDING) AS covered
  FROM repeats),
sums AS (
  SELECT doc_id, sum(length(word)) AS chars, count(*) FILTER (covered) AS covered_words,
    sum(length(word) * covered::INT) AS covered_chars, bool_or(starts_long_repeat) AS has_long_repeat
  FROM coverage GROUP BY ALL)
SELECT doc_id, len(words) AS n_words, coalesce(chars, 0)::BIGINT AS word_chars,
  len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
  len(lines) - len(list_distinct(lines)) AS n_dup_lines,
  coalesce(covered_words, 0) AS n_repeat_words,
  n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
  NOT base_failed AND NOT has_long_repeat AND 100 * covered_chars <= 25 * chars AS kept,
  coalesce(covered_chars, 0)::BIGINT AS repeat_chars
FROM split LEFT JOIN sums USING (doc_id)
