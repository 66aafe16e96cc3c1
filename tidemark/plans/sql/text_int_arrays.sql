-- Integer texts typed as an integer array.
SELECT record_id, CAST(int_texts AS INTEGER[]) AS ints FROM text_records
