WITH fields AS (
    SELECT object_key, CAST(generate_subscripts(header, 1) AS INTEGER) AS position,
        unnest(header) AS column_name
    FROM files WHERE is_utf8
),
cells AS (
    SELECT object_key, generate_subscripts(cells, 1) AS position, unnest(cells) AS cell FROM file_rows
)
SELECT object_key, position, column_name, count(cell) AS value_count,
    CASE
        WHEN value_count = 0 THEN 'string'
        WHEN value_count = count_if(
            regexp_full_match(cell, '[+-]?[0-9]+') AND TRY_CAST(cell AS BIGINT) IS NOT NULL
        ) THEN 'bigint'
        WHEN bool_and(regexp_full_match(cell, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))
            THEN 'double'
        WHEN bool_and(lower(cell) IN ('true', 'false')) THEN 'boolean'
        WHEN value_count = count_if(
            strftime(TRY_CAST(cell AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = cell
                AND length(cell) = 19 AND cell >= '0001'
        ) THEN 'timestamp'
        ELSE 'string'
    END AS inferred_type
FROM fields LEFT JOIN cells USING (object_key, position)
GROUP BY object_key, position, column_name
