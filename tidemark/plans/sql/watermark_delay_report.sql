-- Bids, windows and spend lost under each watermark delay.
WITH b AS (
  SELECT topic, "partition", "offset", "timestamp",
         strptime(json_extract_string(value, '$.bidtime'), '%Y-%m-%d %H:%M:%S') AS bidtime,
         TRY_CAST(json_extract_string(value, '$.price') AS DECIMAL(18,2)) AS price
  FROM bid_messages),
s AS (SELECT *, time_bucket(INTERVAL '30 seconds', bidtime) + INTERVAL 30 SECOND AS edt,
             max(bidtime) OVER (ORDER BY "timestamp", topic, "partition", "offset"
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
      FROM b),
d AS (SELECT CAST(unnest([0, 2, 4, 10, 30, 60, 300, 3600]) AS INTEGER) AS delay_s)
SELECT delay_s, count(edt) AS late_bids, count(DISTINCT edt) AS late_windows,
       CAST(coalesce(sum(price), 0) AS DOUBLE) AS lost_price
FROM d LEFT JOIN s ON edt <= seen - to_seconds(delay_s) GROUP BY delay_s
