-- Word counts per 30-second window, province and sex over all decoded views.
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
      FROM v WHERE click_time IS NOT NULL)
SELECT province, sex, word, time_bucket(INTERVAL '30 seconds', click_time) AS stt,
       time_bucket(INTERVAL '30 seconds', click_time) + INTERVAL 30 SECOND AS edt,
       CAST(count(*) AS BIGINT) AS ct
FROM w GROUP BY ALL
