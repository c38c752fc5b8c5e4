SELECT object_key, size_bytes, skip_reason, key_date AS path_date,
    CASE WHEN skip_reason IS NULL THEN 'enriched/' || substr(object_key, 11) END AS output_key
FROM objects
