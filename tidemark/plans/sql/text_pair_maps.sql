-- Alternating key and value texts as an integer map, the last value of a key winning.
WITH e AS (SELECT record_id, generate_subscripts(pair_texts, 1) AS i, unnest(pair_texts) AS t FROM text_records),
p AS (SELECT k.record_id, CAST(k.t AS INTEGER) AS k, CAST(v.t AS INTEGER) AS v, k.i
      FROM e k JOIN e v ON v.record_id = k.record_id AND v.i = k.i + 1 WHERE k.i % 2 = 1),
l AS (SELECT record_id, k, arg_max(v, i) AS v FROM p GROUP BY record_id, k)
SELECT r.record_id,
       CASE WHEN r.pair_texts IS NULL THEN NULL
            ELSE coalesce(m.pairs, MAP()::MAP(INTEGER, INTEGER)) END AS pairs
FROM text_records r
LEFT JOIN (SELECT record_id, map_from_entries(list(struct_pack(k := k, v := v))) AS pairs
           FROM l GROUP BY record_id) m ON m.record_id = r.record_id
