WITH corrected AS (
    SELECT DISTINCT ON (name, reading_time) name, reading_time, latitude, longitude
    FROM fixes
    ORDER BY name, reading_time, uploaded_at DESC, file_key DESC, line_no DESC
),
runs AS (
    SELECT name, min(reading_time) AS valid_from, latitude, longitude, count(*) AS reading_count
    FROM (
        SELECT *, row_number() OVER (PARTITION BY name ORDER BY reading_time)
            - row_number() OVER (PARTITION BY name, latitude, longitude ORDER BY reading_time) AS run
        FROM corrected
    )
    GROUP BY name, latitude, longitude, run
)
SELECT name, valid_from, lead(valid_from) OVER (PARTITION BY name ORDER BY valid_from) AS valid_to,
    latitude, longitude, reading_count
FROM runs
