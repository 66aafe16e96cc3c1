-- Probe time as +08:00 wall-clock text with whole seconds.
SELECT probe_id, strftime(timezone('UTC', probe_time) + INTERVAL 8 HOUR, '%Y-%m-%d %H:%M:%S') AS local_text
FROM lookup_probes
