-- Views a 2-second watermark drops when read in arrival order.
WITH v AS (
  SELECT topic, "partition", "offset", "timestamp",
         TRY_CAST(json_extract_string(value, '$.product_id') AS INTEGER) AS product_id,
         json_extract_string(value, '$.sex') AS sex,
         json_extract_string(value, '$.province') AS province,
         json_extract_string(value, '$.full_name') AS full_name,
         try_strptime(json_extract_string(value, '$.click_time'), '%Y-%m-%d %H:%M:%S.%g') AS click_time
  FROM view_messages
  WHERE json_valid(value) AND json_type(value) = 'OBJECT'),
s AS (SELECT topic, "partition", "offset", click_time,
             time_bucket(INTERVAL '30 seconds', click_time) + INTERVAL 30 SECOND AS edt,
             max(click_time) OVER (ORDER BY "timestamp", topic, "partition", "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
      FROM v WHERE click_time IS NOT NULL)
SELECT topic, "partition", "offset", click_time, edt FROM s WHERE edt <= seen - INTERVAL 2 SECOND
