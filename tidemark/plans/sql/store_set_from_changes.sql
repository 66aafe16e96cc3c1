-- Distinct items of each key's live writes, sorted.
WITH d AS (SELECT key, max(seq) AS ds FROM store_changes WHERE op = '-D' GROUP BY key),
e AS (SELECT key, unnest(items) AS item FROM store_changes LEFT JOIN d USING (key)
      WHERE op IN ('+I', '+U') AND (ds IS NULL OR seq > ds))
SELECT key, list_sort(list(DISTINCT item)) AS value FROM e GROUP BY key
