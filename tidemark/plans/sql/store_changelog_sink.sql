-- Snapshot hash table with the whole changelog applied in seq order.
WITH st AS (SELECT key, unnest(map_keys(fields)) AS f, unnest(map_values(fields)) AS v,
                   -9223372036854775808 AS seq
            FROM store_snapshot WHERE kind = 'hash' AND cardinality(fields) > 0),
ch AS (SELECT key, unnest(map_keys(fields)) AS f, unnest(map_values(fields)) AS v, seq
       FROM store_changes WHERE op IN ('+I', '+U')),
d AS (SELECT key, max(seq) AS ds FROM store_changes WHERE op = '-D' GROUP BY key),
l AS (SELECT key, f, arg_max(v, seq) AS v, max(seq) AS s FROM (SELECT * FROM st UNION ALL SELECT * FROM ch)
      GROUP BY key, f)
SELECT l.key, map_from_entries(list(struct_pack(k := f, v := v))) AS value
FROM l LEFT JOIN d USING (key) WHERE ds IS NULL OR s > ds GROUP BY l.key
