-- Starting map merged with every earlier probe's fields, each field's latest value winning.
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
r AS (SELECT *, row_number() OVER (ORDER BY probe_time, probe_id) AS rk FROM v),
w AS (SELECT lookup_key, rk, unnest(map_keys(fields)) AS f, unnest(map_values(fields)) AS fv
      FROM r WHERE lookup_key IS NOT NULL),
e AS (SELECT r.probe_id, w.f, arg_max(w.fv, w.rk) AS fv
      FROM r JOIN w ON w.lookup_key = r.lookup_key AND w.rk < r.rk GROUP BY r.probe_id, w.f),
m AS (SELECT probe_id, map_from_entries(list(struct_pack(k := f, v := fv))) AS earlier FROM e GROUP BY probe_id),
s AS (SELECT key, fields FROM store_snapshot WHERE kind = 'hash' AND cardinality(fields) > 0)
SELECT r.probe_id, r.lookup_key,
       CASE WHEN r.lookup_key IS NULL THEN MAP()::MAP(VARCHAR, VARCHAR)
            ELSE map_concat(coalesce(s.fields, MAP()::MAP(VARCHAR, VARCHAR)),
                            coalesce(m.earlier, MAP()::MAP(VARCHAR, VARCHAR))) END AS prev
FROM r LEFT JOIN m ON m.probe_id = r.probe_id LEFT JOIN s ON s.key = r.lookup_key
