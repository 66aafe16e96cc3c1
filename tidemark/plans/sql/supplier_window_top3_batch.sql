-- Top three suppliers by exact spend in each 30-second window.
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
SELECT CAST(p AS DOUBLE) AS price, supplier, s AS stt, s + INTERVAL 30 SECOND AS edt,
       CAST(rn AS INTEGER) AS rn
FROM r WHERE rn <= 3
