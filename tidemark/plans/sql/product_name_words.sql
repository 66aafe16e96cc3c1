-- Words of each decoded product name with their 1-based positions.
WITH v AS (
  SELECT topic, "partition", "offset", "timestamp",
         TRY_CAST(json_extract_string(value, '$.product_id') AS INTEGER) AS product_id,
         json_extract_string(value, '$.sex') AS sex,
         json_extract_string(value, '$.province') AS province,
         json_extract_string(value, '$.full_name') AS full_name,
         try_strptime(json_extract_string(value, '$.click_time'), '%Y-%m-%d %H:%M:%S.%g') AS click_time
  FROM view_messages
  WHERE json_valid(value) AND json_type(value) = 'OBJECT'),
w AS (SELECT topic, "partition", "offset", regexp_extract_all(full_name, '[\p{L}\p{N}]+') AS ws FROM v)
SELECT topic, "partition", "offset", CAST(generate_subscripts(ws, 1) AS INTEGER) AS pos, unnest(ws) AS word
FROM w
