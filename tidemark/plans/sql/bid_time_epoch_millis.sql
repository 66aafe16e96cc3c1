-- Bid time text read as a +08:00 wall clock, in epoch milliseconds.
SELECT topic, "partition", "offset", t AS bidtime_text,
       epoch_ms(strptime(t, '%Y-%m-%d %H:%M:%S')) - 28800000 AS millis
FROM (SELECT topic, "partition", "offset", json_extract_string(value, '$.bidtime') AS t
      FROM bid_messages)
