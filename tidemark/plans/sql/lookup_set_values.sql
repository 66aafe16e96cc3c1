-- Sorted distinct set members under each probe's key; empty on a miss.
SELECT p.probe_id, p.store_key, coalesce(list_sort(list_distinct(s.items)), []::VARCHAR[]) AS value
FROM lookup_probes p
LEFT JOIN (SELECT key, items FROM store_snapshot WHERE kind = 'set') s ON s.key = p.store_key
