-- List table at a time when each write restarts a 600 s expiry.
WITH c AS (SELECT DISTINCT seq, ts, op, key, items FROM store_changes
           WHERE op <> '-U' AND ts <= TIMESTAMPTZ '2026-05-06 00:00:00+00'),
w AS (SELECT *, lag(ts) OVER (PARTITION BY key ORDER BY seq) AS pts FROM c WHERE op IN ('+I', '+U')),
r AS (SELECT key, max(seq) AS rs FROM (
        SELECT key, seq FROM w WHERE pts IS NOT NULL AND ts > pts + INTERVAL 600 SECOND
        UNION ALL SELECT key, seq FROM c WHERE op = '-D') GROUP BY key),
l AS (SELECT key, arg_max(op, seq) AS lop, arg_max(ts, seq) AS lts FROM c GROUP BY key),
k AS (SELECT key FROM l WHERE lop IN ('+I', '+U')
      AND lts + INTERVAL 600 SECOND >= TIMESTAMPTZ '2026-05-06 00:00:00+00'),
e AS (SELECT w.key, seq, unnest(items) AS item, generate_subscripts(items, 1) AS pos
      FROM w JOIN k USING (key) LEFT JOIN r USING (key) WHERE rs IS NULL OR seq >= rs)
SELECT key, list(item ORDER BY seq DESC, pos DESC) AS value FROM e GROUP BY key
