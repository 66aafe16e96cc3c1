-- Difference between each window's top 3 without late bids and with them.
WITH b AS (
  SELECT topic, "partition", "offset", "timestamp",
         strptime(json_extract_string(value, '$.bidtime'), '%Y-%m-%d %H:%M:%S') AS bidtime,
         TRY_CAST(json_extract_string(value, '$.price') AS DECIMAL(18, 2)) AS price,
         json_extract_string(value, '$.supplier') AS supplier
  FROM bid_messages WHERE value IS NOT NULL),
s AS (SELECT *, time_bucket(INTERVAL '30 seconds', bidtime) AS stt,
             max(bidtime) OVER (ORDER BY "timestamp", topic, "partition", "offset"
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
      FROM b),
n AS (SELECT stt, supplier, sum(price) AS price,
             row_number() OVER (PARTITION BY stt ORDER BY sum(price) DESC NULLS LAST, supplier) AS rn
      FROM s GROUP BY stt, supplier QUALIFY rn <= 3),
o AS (SELECT stt, supplier, sum(price) AS price,
             row_number() OVER (PARTITION BY stt ORDER BY sum(price) DESC NULLS LAST, supplier) AS rn
      FROM s WHERE seen IS NULL OR stt + INTERVAL 30 SECOND > seen - INTERVAL 2 SECOND
      GROUP BY stt, supplier QUALIFY rn <= 3)
SELECT coalesce(n.stt, o.stt) AS stt, coalesce(n.stt, o.stt) + INTERVAL 30 SECOND AS edt,
       coalesce(n.supplier, o.supplier) AS supplier,
       o.rn::INT AS old_rn, o.price::DOUBLE AS old_price, n.rn::INT AS new_rn, n.price::DOUBLE AS new_price
FROM n FULL JOIN o ON n.stt = o.stt AND n.supplier IS NOT DISTINCT FROM o.supplier
WHERE o.rn IS DISTINCT FROM n.rn OR o.price IS DISTINCT FROM n.price
