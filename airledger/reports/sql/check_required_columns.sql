SELECT object_key, CASE WHEN is_utf8 THEN CAST(len(header) AS INTEGER) END AS column_count, problem
FROM files
