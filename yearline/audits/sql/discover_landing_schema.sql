WITH members AS (
  SELECT landed_at, field, json_type(record, '$."' || field || '"') AS type
  FROM (SELECT *, unnest(list_distinct(json_keys(record))) AS field FROM landed)
),
kinds AS (
  SELECT *,
    CASE WHEN type IN ('ARRAY', 'BOOLEAN', 'OBJECT') THEN lower(type)
      WHEN type = 'VARCHAR' THEN 'string' WHEN type <> 'NULL' THEN 'number'
    END AS kind
  FROM members
)
SELECT field, count(*) AS lines_present, count(kind) AS lines_filled,
  min(landed_at) AS first_landed_at,
  coalesce(string_agg(DISTINCT kind, ',' ORDER BY kind), '') AS json_types,
  field NOT IN (SELECT column_name FROM (DESCRIBE bronze_records)) AS is_new
FROM kinds GROUP BY field
