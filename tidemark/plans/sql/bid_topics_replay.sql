SELECT CAST(row_number() OVER (ORDER BY timestamp, topic, partition, "offset") - 1 AS BIGINT) AS replay_offset,
       topic, partition, "offset", timestamp, value
FROM bid_messages
WHERE topic IN ('bids_primary', 'bids_backup')
