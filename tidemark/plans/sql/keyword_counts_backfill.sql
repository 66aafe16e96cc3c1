-- Word counts without late views, except for one day that counts them all.
WITH v AS (
  SELECT topic, "partition", "offset", "timestamp",
         json_extract_string(value, '$.sex') AS sex,
         json_extract_string(value, '$.province') AS province,
         json_extract_string(value, '$.full_name') AS full_name,
         try_strptime(json_extract_string(value, '$.click_time'), '%Y-%m-%d %H:%M:%S.%g') AS click_time
  FROM view_messages
  WHERE json_valid(value) AND json_type(value) = 'OBJECT'),
s AS (SELECT *, time_bucket(INTERVAL '30 seconds', click_time) AS stt,
             max(click_time) OVER (ORDER BY "timestamp", topic, "partition", "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
      FROM v WHERE click_time IS NOT NULL),
w AS (SELECT province, sex, stt, unnest(regexp_extract_all(full_name, '[\p{L}\p{N}]+')) AS word FROM s
      WHERE CAST(stt AS DATE) = DATE '2026-05-05' OR seen IS NULL
         OR stt + INTERVAL 30 SECOND > seen - INTERVAL 2 SECOND)
SELECT province, sex, word, stt, stt + INTERVAL 30 SECOND AS edt, CAST(count(*) AS BIGINT) AS ct FROM w GROUP BY ALL
