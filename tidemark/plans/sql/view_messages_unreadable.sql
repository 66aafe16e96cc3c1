-- Page-view messages that are not JSON objects.
SELECT topic, "partition", "offset", value
FROM view_messages
WHERE value IS NULL OR NOT json_valid(value) OR json_type(value) <> 'OBJECT'
