-- Bids a 2-second watermark drops when both topics are read in arrival order.
WITH b AS (
  SELECT topic, "partition", "offset", "timestamp",
         strptime(json_extract_string(value, '$.bidtime'), '%Y-%m-%d %H:%M:%S') AS bidtime,
         TRY_CAST(json_extract_string(value, '$.price') AS DOUBLE) AS price,
         json_extract_string(value, '$.supplier') AS supplier
  FROM bid_messages),
s AS (SELECT *, time_bucket(INTERVAL '30 seconds', bidtime) + INTERVAL 30 SECOND AS edt,
             max(bidtime) OVER (ORDER BY "timestamp", topic, "partition", "offset"
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
      FROM b)
SELECT topic, "partition", "offset", bidtime, supplier, price, edt FROM s
WHERE edt <= seen - INTERVAL 2 SECOND
