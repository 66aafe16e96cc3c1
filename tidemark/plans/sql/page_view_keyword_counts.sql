-- Word counts per 30-second window, province and decoded sex over all page views.
WITH v AS (SELECT province, CASE WHEN sex = 1 THEN '男' WHEN sex IS NOT NULL THEN '女' END AS sex,
                  full_name, timezone('UTC', click_time) AS click_time
           FROM page_views),
w AS (SELECT province, sex, click_time, unnest(regexp_extract_all(full_name, '[\p{L}\p{N}]+')) AS word FROM v)
SELECT province, sex, word, time_bucket(INTERVAL '30 seconds', click_time) AS stt,
       time_bucket(INTERVAL '30 seconds', click_time) + INTERVAL 30 SECOND AS edt,
       CAST(count(*) AS BIGINT) AS ct
FROM w GROUP BY ALL
