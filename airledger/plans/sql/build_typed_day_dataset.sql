WITH names AS (
    SELECT * FROM (
        SELECT DISTINCT unnest(header) AS column_name
        FROM files WHERE is_utf8 AND list_contains(header, 'time_nano')
    )
    WHERE column_name NOT IN ('', 'date')
),
dated AS (
    SELECT header, cells, cells[list_position(header, 'time_nano')] AS raw_time,
        CASE
            WHEN regexp_full_match(raw_time, '[0-9]+')
                THEN DATE '1970-01-01' + CAST(TRY_CAST(raw_time AS BIGINT) // 86400000000000 AS INTEGER)
            WHEN strftime(TRY_CAST(raw_time AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = raw_time
                AND length(raw_time) = 19 AND raw_time >= '0001'
                THEN CAST(TRY_CAST(raw_time AS TIMESTAMP) AS DATE)
        END AS date
    FROM file_rows WHERE list_contains(header, 'time_nano')
),
day_cells AS (
    SELECT date, column_name, cells[list_position(header, column_name)] AS cell FROM dated, names
),
types AS (
    SELECT column_name,
        CASE
            WHEN count(cell) = 0 THEN 'string'
            WHEN count(cell) = count_if(
                regexp_full_match(cell, '[+-]?[0-9]+') AND TRY_CAST(cell AS BIGINT) IS NOT NULL
            ) THEN 'bigint'
            WHEN bool_and(regexp_full_match(cell, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))
                THEN 'double'
            WHEN bool_and(lower(cell) IN ('true', 'false')) THEN 'boolean'
            WHEN count(cell) = count_if(
                strftime(TRY_CAST(cell AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = cell
                    AND length(cell) = 19 AND cell >= '0001'
            ) THEN 'timestamp'
            ELSE 'string'
        END AS data_type
    FROM day_cells GROUP BY column_name
)
SELECT date, column_name, data_type, count(*) AS row_count, count(cell) AS value_count,
    CASE data_type
        WHEN 'bigint' THEN count(DISTINCT TRY_CAST(cell AS BIGINT))
        WHEN 'double' THEN count(DISTINCT TRY_CAST(cell AS DOUBLE))
        WHEN 'boolean' THEN count(DISTINCT lower(cell))
        ELSE count(DISTINCT cell)
    END AS distinct_count
FROM day_cells JOIN types USING (column_name)
GROUP BY date, column_name, data_type
