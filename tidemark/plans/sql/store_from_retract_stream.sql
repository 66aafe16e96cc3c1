-- Every change writes its key; the largest seq wins.
SELECT key, arg_max(key || ',' || coalesce(col_a, 'null') || ',' || coalesce(col_b, 'null'), seq) AS value
FROM store_changes GROUP BY key
