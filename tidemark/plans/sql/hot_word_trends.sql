-- Words of each day and province whose count grew most since the day before.
WITH v AS (
  SELECT json_extract_string(value, '$.province') AS province,
         json_extract_string(value, '$.full_name') AS full_name,
         CAST(try_strptime(json_extract_string(value, '$.click_time'), '%Y-%m-%d %H:%M:%S.%g') AS DATE) AS day
  FROM view_messages
  WHERE json_valid(value) AND json_type(value) = 'OBJECT'),
w AS (SELECT day, province, unnest(regexp_extract_all(full_name, '[\p{L}\p{N}]+')) AS word FROM v WHERE day IS NOT NULL),
c AS (SELECT day, province, word, count(*) AS ct FROM w GROUP BY ALL),
g AS (SELECT c.day, c.province, c.word, c.ct AS total_count, c.ct - coalesce(b.ct, 0) AS growth
      FROM c LEFT JOIN c b ON b.day = c.day - 1 AND b.word = c.word AND b.province IS NOT DISTINCT FROM c.province
      WHERE c.day > (SELECT min(day) FROM v)),
r AS (SELECT *, row_number() OVER (PARTITION BY day, province ORDER BY growth DESC, word) AS rn FROM g WHERE growth > 0)
SELECT day, province, rn, word, total_count, growth FROM r WHERE rn <= 3
