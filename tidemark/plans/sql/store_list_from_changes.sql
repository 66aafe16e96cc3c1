-- Each live write pushes its items onto the head of the key's list.
WITH c AS (SELECT DISTINCT seq, op, key, items FROM store_changes),
d AS (SELECT key, max(seq) AS ds FROM c WHERE op = '-D' GROUP BY key),
w AS (SELECT c.* FROM c LEFT JOIN d USING (key)
      WHERE op IN ('+I', '+U') AND (ds IS NULL OR seq > ds)),
e AS (SELECT key, seq, unnest(items) AS item, generate_subscripts(items, 1) AS pos FROM w)
SELECT key, list(item ORDER BY seq DESC, pos DESC) AS value FROM e GROUP BY key
