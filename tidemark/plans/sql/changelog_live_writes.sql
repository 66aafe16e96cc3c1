-- Inserts and updates after each key's last delete, one row per change.
WITH c AS (SELECT DISTINCT seq, ts, op, key FROM store_changes),
d AS (SELECT key, max(seq) AS ds FROM c WHERE op = '-D' GROUP BY key)
SELECT c.seq, c.ts, c.op, c.key FROM c LEFT JOIN d ON c.key = d.key
WHERE c.op IN ('+I', '+U') AND (d.ds IS NULL OR c.seq > d.ds)
