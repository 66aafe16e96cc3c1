-- Keys that differ between the snapshot and the store after the changelog.
WITH l AS (SELECT key, arg_max(op, seq) AS lop,
                  arg_max(key || ',' || coalesce(col_a, 'null') || ',' || coalesce(col_b, 'null'), seq) AS txt
           FROM store_changes WHERE op <> '-U' GROUP BY key),
n AS (SELECT key, 'string' AS kind, txt FROM l WHERE lop <> '-D'),
o AS (SELECT key, kind, text_value FROM store_snapshot WHERE key IN (SELECT key FROM l))
SELECT key, CASE WHEN o.kind IS NULL THEN '+I' WHEN n.kind IS NULL THEN '-D' ELSE '+U' END AS op, n.txt AS value
FROM n FULL JOIN o USING (key)
WHERE o.kind IS DISTINCT FROM n.kind OR o.text_value IS DISTINCT FROM n.txt
