-- Live writes merged field by field, the newest value of each field winning.
WITH d AS (SELECT key, max(seq) AS ds FROM store_changes WHERE op = '-D' GROUP BY key),
w AS (SELECT key, seq, unnest(map_keys(fields)) AS f, unnest(map_values(fields)) AS v
      FROM store_changes LEFT JOIN d USING (key)
      WHERE op IN ('+I', '+U') AND (ds IS NULL OR seq > ds)),
l AS (SELECT key, f, arg_max(v, seq) AS v FROM w GROUP BY key, f)
SELECT key, map_from_entries(list(struct_pack(k := f, v := v))) AS value FROM l GROUP BY key
