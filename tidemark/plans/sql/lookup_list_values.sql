-- List under each probe's key, head first; empty on a miss.
SELECT p.probe_id, p.store_key, coalesce(s.items, []::VARCHAR[]) AS value
FROM lookup_probes p
LEFT JOIN (SELECT key, items FROM store_snapshot WHERE kind = 'list') s ON s.key = p.store_key
