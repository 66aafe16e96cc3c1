-- Store key, string value and field map of each packed lookup text.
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
      FROM u)
SELECT probe_id, lookup_key, value, fields FROM v
