-- Three texts typed by position as a row (id, word, amount).
SELECT record_id,
       CASE WHEN row_texts IS NOT NULL THEN
         struct_pack(id := CAST(row_texts[1] AS INTEGER), word := row_texts[2],
                     amount := CAST(row_texts[3] AS DOUBLE)) END AS "row"
FROM text_records
