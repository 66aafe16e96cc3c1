-- Text record fields typed by their declared scalar types.
SELECT record_id,
       CASE WHEN c_bool IS NOT NULL THEN lower(c_bool) = 'true' END AS c_bool,
       CAST(c_tinyint AS TINYINT) AS c_tinyint, CAST(c_smallint AS SMALLINT) AS c_smallint,
       CAST(c_int AS INTEGER) AS c_int, CAST(c_bigint AS BIGINT) AS c_bigint,
       CAST(c_float AS FLOAT) AS c_float, CAST(c_double AS DOUBLE) AS c_double,
       CAST(c_decimal AS DECIMAL(8,3)) AS c_decimal, CAST(strptime(c_date, '%Y-%m-%d') AS DATE) AS c_date,
       strptime('1970-01-01 ' || c_time, '%Y-%m-%d %H:%M:%S') AS c_time,
       CAST(substr(c_timestamp, 1, 26) AS TIMESTAMP) AS c_timestamp
FROM text_records
