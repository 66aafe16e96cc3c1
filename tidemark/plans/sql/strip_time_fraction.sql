-- Timestamp text cut just before its last '.'.
SELECT record_id,
       CASE WHEN c_timestamp IS NULL THEN NULL
            WHEN strpos(c_timestamp, '.') = 0 THEN c_timestamp
            ELSE regexp_replace(c_timestamp, '\.[^.]*$', '') END AS stripped
FROM text_records
