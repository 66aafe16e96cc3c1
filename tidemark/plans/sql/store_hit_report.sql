WITH hits AS (
  SELECT p.page, s.kind, count(*) AS lookups, count(DISTINCT p.store_key) AS keys
  FROM lookup_probes p LEFT JOIN store_snapshot s ON s.key = p.store_key
  GROUP BY ALL
)
SELECT page, kind, lookups, keys, lookups / sum(lookups) OVER (PARTITION BY page) AS share
FROM hits
