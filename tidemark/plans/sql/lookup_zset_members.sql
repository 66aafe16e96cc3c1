-- Sorted-set members by ascending score, then member; empty on a miss.
SELECT p.probe_id, p.store_key,
       coalesce(list_transform(list_sort(s.scored), lambda x: x.member), []::VARCHAR[]) AS value
FROM lookup_probes p
LEFT JOIN (SELECT key, scored FROM store_snapshot WHERE kind = 'zset') s ON s.key = p.store_key
