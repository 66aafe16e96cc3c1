-- Most counted words of each province in one day, and of female visitors overall.
WITH v AS (
  SELECT json_extract_string(value, '$.sex') AS sex,
         json_extract_string(value, '$.province') AS province,
         json_extract_string(value, '$.full_name') AS full_name,
         try_strptime(json_extract_string(value, '$.click_time'), '%Y-%m-%d %H:%M:%S.%g') AS click_time
  FROM view_messages
  WHERE json_valid(value) AND json_type(value) = 'OBJECT'),
w AS (SELECT province, sex, time_bucket(INTERVAL '30 seconds', click_time) AS s, click_time,
             unnest(regexp_extract_all(full_name, '[\p{L}\p{N}]+')) AS word FROM v),
t AS (SELECT 'province' AS report, province, word, count(*) AS total FROM w
      WHERE s > TIMESTAMP '2026-05-05 00:00:00' AND s + INTERVAL 30 SECOND < TIMESTAMP '2026-05-05 23:59:59'
      GROUP BY province, word
      UNION ALL
      SELECT 'female', NULL, word, count(*) FROM w WHERE sex = '女' AND click_time IS NOT NULL GROUP BY word),
r AS (SELECT *, row_number() OVER (PARTITION BY report, province ORDER BY total DESC, word) AS rn FROM t)
SELECT report, province, rn, word, total AS total_count FROM r
WHERE rn <= CASE report WHEN 'province' THEN 3 ELSE 10 END
