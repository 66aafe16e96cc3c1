-- String value under each probe's key in a frozen snapshot; NULL on a miss.
SELECT p.probe_id, p.store_key, s.text_value AS value
FROM lookup_probes p
LEFT JOIN (SELECT key, text_value FROM store_snapshot WHERE kind = 'string') s ON s.key = p.store_key
