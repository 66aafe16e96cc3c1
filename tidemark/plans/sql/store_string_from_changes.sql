-- Last live write per key, key and columns joined by commas.
WITH c AS (SELECT DISTINCT seq, op, key, col_a, col_b FROM store_changes),
d AS (SELECT key, max(seq) AS ds FROM c WHERE op = '-D' GROUP BY key),
w AS (SELECT c.* FROM c LEFT JOIN d USING (key)
      WHERE op IN ('+I', '+U') AND (ds IS NULL OR seq > ds))
SELECT key, arg_max(key || ',' || coalesce(col_a, 'null') || ',' || coalesce(col_b, 'null'), seq) AS value
FROM w GROUP BY key
