-- Snapshot with the changelog applied as string writes and deletes.
WITH c AS (SELECT DISTINCT seq, op, key, col_a, col_b FROM store_changes WHERE op <> '-U'),
l AS (SELECT key, arg_max(op, seq) AS lop,
             arg_max(key || ',' || coalesce(col_a, 'null') || ',' || coalesce(col_b, 'null'), seq) AS txt
      FROM c GROUP BY key)
SELECT s.key, s.kind, s.text_value, s.fields, s.items, s.scored FROM store_snapshot s
WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.key = s.key)
UNION ALL
SELECT key, 'string', txt, NULL::MAP(VARCHAR, VARCHAR), NULL::VARCHAR[],
       NULL::STRUCT(score DOUBLE, member VARCHAR)[]
FROM l WHERE lop IN ('+I', '+U')
