-- Field map first stored under each probe's key, stored only when the key is new.
WITH t AS (SELECT probe_id, probe_time, list_filter(string_split(packed, '|'), lambda x: x <> '') AS tk
           FROM lookup_probes),
u AS (SELECT probe_id, probe_time,
             CASE WHEN len(tk) >= 1 THEN tk[len(tk)] END AS lookup_key,
             CASE WHEN len(tk) >= 2 THEN tk[len(tk) - 1] END AS value,
             list_transform(range(1, CAST(greatest((len(tk) - 1) // 2, 0) AS BIGINT) + 1),
                            lambda i: struct_pack(k := tk[2 * i - 1], v := tk[2 * i])) AS ent
      FROM t),
v AS (SELECT probe_id, probe_time, lookup_key, value,
             coalesce(map_from_entries(list_filter(ent, lambda x, i: NOT list_contains(list_transform(ent[i + 1:], lambda y: y.k), x.k))),
                      MAP()::MAP(VARCHAR, VARCHAR)) AS fields
      FROM u),
s AS (SELECT key, fields FROM store_snapshot WHERE kind = 'hash' AND cardinality(fields) > 0)
SELECT v.probe_id, v.lookup_key,
       CASE WHEN v.lookup_key IS NULL THEN MAP()::MAP(VARCHAR, VARCHAR) ELSE coalesce(s.fields,
            first_value(CASE WHEN cardinality(v.fields) > 0 THEN v.fields END IGNORE NULLS)
              OVER (PARTITION BY v.lookup_key ORDER BY v.probe_time, v.probe_id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
            MAP()::MAP(VARCHAR, VARCHAR)) END AS prev
FROM v LEFT JOIN s ON s.key = v.lookup_key
