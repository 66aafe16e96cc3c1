-- Each distinct integer of the bag with its number of occurrences.
WITH e AS (SELECT record_id, CAST(unnest(bag_texts) AS INTEGER) AS v FROM text_records),
c AS (SELECT record_id, v, CAST(count(*) AS INTEGER) AS n FROM e GROUP BY ALL)
SELECT r.record_id,
       CASE WHEN r.bag_texts IS NULL THEN NULL
            ELSE coalesce(m.bag, MAP()::MAP(INTEGER, INTEGER)) END AS bag
FROM text_records r
LEFT JOIN (SELECT record_id, map_from_entries(list(struct_pack(k := v, v := n))) AS bag
           FROM c GROUP BY record_id) m ON m.record_id = r.record_id
