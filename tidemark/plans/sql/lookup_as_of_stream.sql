-- String value of each probe's key as the snapshot plus the changes up to the probe's time leave it.
WITH ev AS (
  SELECT key AS k, ts AS t, 0 AS tie, seq, NULL::BIGINT AS id,
         struct_pack(g := op = '-D', v := key || ',' || coalesce(col_a, 'null') || ',' || coalesce(col_b, 'null')) AS chg
  FROM (SELECT DISTINCT seq, ts, op, key, col_a, col_b FROM store_changes WHERE op <> '-U')
  UNION ALL
  SELECT store_key, probe_time, 1, NULL, probe_id, NULL FROM lookup_probes WHERE store_key IS NOT NULL),
sc AS (SELECT id, tie, last_value(chg IGNORE NULLS) OVER (PARTITION BY k ORDER BY t, tie, seq, id
                                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
       FROM ev),
s AS (SELECT key, text_value FROM store_snapshot WHERE kind = 'string')
SELECT p.probe_id, p.store_key,
       CASE WHEN p.store_key IS NULL THEN NULL
            WHEN sc.seen IS NULL THEN s.text_value
            WHEN NOT sc.seen.g THEN sc.seen.v END AS value
FROM lookup_probes p
LEFT JOIN sc ON sc.id = p.probe_id AND sc.tie = 1
LEFT JOIN s ON s.key = p.store_key
