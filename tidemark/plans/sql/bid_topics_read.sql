-- Both bid topics as one table of message texts.
SELECT topic, "partition", "offset", value FROM bid_messages
WHERE topic IN ('bids_primary', 'bids_backup')
