-- Periods of one string value per key, from the snapshot and the changelog.
WITH e AS (
  SELECT key, -1 AS place, NULL AS from_seq, text_value AS value, NULL AS ts
  FROM store_snapshot WHERE kind = 'string' AND text_value IS NOT NULL
  UNION ALL
  SELECT DISTINCT ON (seq) key, seq, seq,
         CASE WHEN op <> '-D' THEN key || ',' || coalesce(col_a, 'null') || ',' || coalesce(col_b, 'null') END, ts
  FROM store_changes WHERE op <> '-U'),
t AS (SELECT *, lag(value) OVER (PARTITION BY key ORDER BY place) AS held FROM e),
p AS (SELECT *, lead(ts) OVER (PARTITION BY key ORDER BY place) AS valid_to FROM t WHERE value IS DISTINCT FROM held)
SELECT key, from_seq, value, ts AS valid_from, valid_to FROM p WHERE value IS NOT NULL
