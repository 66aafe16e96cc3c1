-- Bid time shifted by the fixed eight-hour local offset.
SELECT topic, "partition", "offset", bidtime, bidtime + INTERVAL 8 HOUR AS local_time
FROM (SELECT topic, "partition", "offset",
             strptime(json_extract_string(value, '$.bidtime'), '%Y-%m-%d %H:%M:%S') AS bidtime
      FROM bid_messages)
