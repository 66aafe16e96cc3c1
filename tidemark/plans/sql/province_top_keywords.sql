-- Top three words of each province over the windows inside one day.
WITH v AS (
  SELECT topic, "partition", "offset", "timestamp",
         TRY_CAST(json_extract_string(value, '$.product_id') AS INTEGER) AS product_id,
         json_extract_string(value, '$.sex') AS sex,
         json_extract_string(value, '$.province') AS province,
         json_extract_string(value, '$.full_name') AS full_name,
         try_strptime(json_extract_string(value, '$.click_time'), '%Y-%m-%d %H:%M:%S.%g') AS click_time
  FROM view_messages
  WHERE json_valid(value) AND json_type(value) = 'OBJECT'),
w AS (SELECT province, sex, click_time, unnest(regexp_extract_all(full_name, '[\p{L}\p{N}]+')) AS word
      FROM v WHERE click_time IS NOT NULL),
c AS (SELECT province, sex, word, time_bucket(INTERVAL '30 seconds', click_time) AS s, count(*) AS ct
      FROM w GROUP BY ALL),
t AS (SELECT province, word, sum(ct) AS total FROM c
      WHERE s > TIMESTAMP '2026-05-05 00:00:00' AND s + INTERVAL 30 SECOND < TIMESTAMP '2026-05-05 23:59:59'
      GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY province ORDER BY total DESC, word) AS rn FROM t)
SELECT province, word AS keywords, CAST(total AS BIGINT) AS keywords_counts FROM r WHERE rn <= 3
