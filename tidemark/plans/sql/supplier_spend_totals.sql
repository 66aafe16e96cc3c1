-- Exact total spend per supplier over all bids.
SELECT supplier, CAST(SUM(CAST(price AS DECIMAL(18,2))) AS DOUBLE) AS total
FROM (SELECT TRY_CAST(json_extract_string(value, '$.price') AS DOUBLE) AS price,
             json_extract_string(value, '$.supplier') AS supplier
      FROM bid_messages)
GROUP BY supplier
