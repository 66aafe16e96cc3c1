-- Page views decoded from the distinct message texts that are JSON objects.
WITH m AS (SELECT DISTINCT value FROM view_messages WHERE json_valid(value) AND json_type(value) = 'OBJECT')
SELECT TRY_CAST(json_extract_string(value, '$.product_id') AS INTEGER) AS product_id,
       json_extract_string(value, '$.sex') AS sex,
       json_extract_string(value, '$.province') AS province,
       json_extract_string(value, '$.full_name') AS full_name,
       try_strptime(json_extract_string(value, '$.click_time'), '%Y-%m-%d %H:%M:%S.%g') AS click_time
FROM m
