-- Each province with its three most counted words as one text.
WITH v AS (
  SELECT json_extract_string(value, '$.sex') AS sex,
         json_extract_string(value, '$.province') AS province,
         json_extract_string(value, '$.full_name') AS full_name,
         try_strptime(json_extract_string(value, '$.click_time'), '%Y-%m-%d %H:%M:%S.%g') AS click_time
  FROM view_messages
  WHERE json_valid(value) AND json_type(value) = 'OBJECT'),
w AS (SELECT province, sex, time_bucket(INTERVAL '30 seconds', click_time) AS s, click_time,
             unnest(regexp_extract_all(full_name, '[\p{L}\p{N}]+')) AS word FROM v),
t AS (SELECT province, word, count(*) AS total FROM w WHERE province IS NOT NULL GROUP BY province, word),
r AS (SELECT *, row_number() OVER (PARTITION BY province ORDER BY total DESC, word) AS rn FROM t)
SELECT province AS key, province || ',' || string_agg(word, ',' ORDER BY rn) AS value
FROM r WHERE rn <= 3 GROUP BY province
