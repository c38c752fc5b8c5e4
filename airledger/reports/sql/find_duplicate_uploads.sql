WITH contents AS (
    SELECT file_key, max(uploaded_at) AS arrived_at, count(*) AS row_count,
        list(
            (name, time_nano, time_date, location_name, location_latitude, location_longitude, pm25, pm10)
            ORDER BY line_no
        ) AS content
    FROM pollution
    GROUP BY file_key
)
SELECT file_key, first(file_key) OVER (PARTITION BY content ORDER BY arrived_at, file_key) AS original_key,
    row_count
FROM contents
QUALIFY file_key <> original_key
