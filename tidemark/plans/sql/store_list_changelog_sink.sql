-- Snapshot list table with the whole changelog applied in seq order.
WITH st AS (SELECT key, -9223372036854775808 AS seq, list_reverse(items) AS items
            FROM store_snapshot WHERE kind = 'list' AND len(items) > 0),
c AS (SELECT DISTINCT seq, op, key, items FROM store_changes),
d AS (SELECT key, max(seq) AS ds FROM c WHERE op = '-D' GROUP BY key),
w AS (SELECT key, seq, items FROM st UNION ALL SELECT key, seq, items FROM c WHERE op IN ('+I', '+U')),
lw AS (SELECT w.* FROM w LEFT JOIN d USING (key) WHERE ds IS NULL OR seq > ds),
e AS (SELECT key, seq, unnest(items) AS item, generate_subscripts(items, 1) AS pos FROM lw)
SELECT key, list(item ORDER BY seq DESC, pos DESC) AS value FROM e GROUP BY key
