-- Exact price sum per 30-second window and supplier, bounds as text.
WITH b AS (
  SELECT strptime(json_extract_string(value, '$.bidtime'), '%Y-%m-%d %H:%M:%S') AS bidtime,
         TRY_CAST(json_extract_string(value, '$.price') AS DOUBLE) AS price,
         json_extract_string(value, '$.supplier') AS supplier
  FROM bid_messages),
w AS (
  SELECT time_bucket(INTERVAL '30 seconds', bidtime) AS s, supplier,
         SUM(CAST(price AS DECIMAL(18,2))) AS p
  FROM b WHERE bidtime IS NOT NULL GROUP BY 1, 2)
SELECT CAST(p AS DOUBLE) AS price, supplier,
       strftime(s, '%Y-%m-%d %H:%M:%S') AS stt,
       strftime(s + INTERVAL 30 SECOND, '%Y-%m-%d %H:%M:%S') AS edt
FROM w
