-- Ten most counted words in views whose sex is 女.
WITH v AS (
  SELECT topic, "partition", "offset", "timestamp",
         TRY_CAST(json_extract_string(value, '$.product_id') AS INTEGER) AS product_id,
         json_extract_string(value, '$.sex') AS sex,
         json_extract_string(value, '$.province') AS province,
         json_extract_string(value, '$.full_name') AS full_name,
         try_strptime(json_extract_string(value, '$.click_time'), '%Y-%m-%d %H:%M:%S.%g') AS click_time
  FROM view_messages
  WHERE json_valid(value) AND json_type(value) = 'OBJECT'),
w AS (SELECT unnest(regexp_extract_all(full_name, '[\p{L}\p{N}]+')) AS word
      FROM v WHERE click_time IS NOT NULL AND sex = '女')
SELECT word, CAST(count(*) AS BIGINT) AS total_count FROM w
GROUP BY word ORDER BY total_count DESC, word LIMIT 10
