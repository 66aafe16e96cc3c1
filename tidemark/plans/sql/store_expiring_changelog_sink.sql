-- Hash table at the newest change when each write restarts a 3600 s expiry.
WITH c AS (SELECT DISTINCT ON (seq) seq, ts, op, key, fields FROM store_changes),
d AS (SELECT key, max(seq) AS ds FROM c WHERE op = '-D' GROUP BY key),
w AS (SELECT c.key, seq, ts, fields FROM c LEFT JOIN d ON d.key = c.key
      WHERE op IN ('+I', '+U') AND cardinality(fields) > 0 AND (ds IS NULL OR seq > ds)
      UNION ALL
      SELECT s.key, -9223372036854775808, NULL, fields FROM store_snapshot s LEFT JOIN d ON d.key = s.key
      WHERE kind = 'hash' AND cardinality(fields) > 0 AND ds IS NULL),
p AS (SELECT *, lag(ts) OVER (PARTITION BY key ORDER BY seq) AS pts FROM w),
r AS (SELECT key, max(seq) FILTER (WHERE ts > pts + INTERVAL 3600 SECOND) AS rs,
             arg_max(ts, seq) FILTER (WHERE ts IS NOT NULL) + INTERVAL 3600 SECOND AS expires_at
      FROM p GROUP BY key),
e AS (SELECT p.key, expires_at, seq, unnest(map_keys(fields)) AS f, unnest(map_values(fields)) AS v
      FROM p JOIN r ON r.key = p.key
      WHERE (rs IS NULL OR seq >= rs)
        AND (expires_at IS NULL OR expires_at >= (SELECT max(ts) FROM store_changes))),
l AS (SELECT key, expires_at, f, arg_max(v, seq) AS v FROM e GROUP BY ALL)
SELECT key, map_from_entries(list(struct_pack(k := f, v := v))) AS value, expires_at FROM l GROUP BY key, expires_at
