-- Per supplier, the windows in which it is first, second and third, and its sums there.
WITH b AS (
  SELECT strptime(json_extract_string(value, '$.bidtime'), '%Y-%m-%d %H:%M:%S') AS bidtime,
         TRY_CAST(json_extract_string(value, '$.price') AS DOUBLE) AS price,
         json_extract_string(value, '$.supplier') AS supplier
  FROM bid_messages),
w AS (
  SELECT time_bucket(INTERVAL '30 seconds', bidtime) AS s, supplier,
         SUM(CAST(price AS DECIMAL(18,2))) AS p
  FROM b WHERE bidtime IS NOT NULL GROUP BY 1, 2),
r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY s ORDER BY p DESC NULLS LAST, supplier) AS rn
  FROM w)
SELECT supplier, COUNT(*) FILTER (rn = 1) AS firsts, COUNT(*) FILTER (rn = 2) AS seconds,
       COUNT(*) FILTER (rn = 3) AS thirds, CAST(SUM(p) AS DOUBLE) AS total
FROM r WHERE rn <= 3 GROUP BY supplier
