-- Strictly decoded bids: one row per message, bidtime read as UTC.
SELECT topic, "partition", "offset",
       strptime(json_extract_string(value, '$.bidtime'), '%Y-%m-%d %H:%M:%S') AS bidtime,
       TRY_CAST(json_extract_string(value, '$.price') AS DOUBLE) AS price,
       json_extract_string(value, '$.supplier') AS supplier
FROM bid_messages
