WITH corrected AS (
    SELECT DISTINCT ON (name, reading_time) name, reading_time, temperature
    FROM sensors
    WHERE name <> '' AND reading_time IS NOT NULL AND temperature BETWEEN -60 AND 60
    ORDER BY name, reading_time, uploaded_at DESC, file_key DESC, line_no DESC
)
SELECT name, min(reading_time) AS start_time, max(reading_time) AS end_time, count(*) AS reading_count,
    temperature
FROM (
    SELECT *, row_number() OVER (PARTITION BY name ORDER BY reading_time)
        - row_number() OVER (PARTITION BY name, temperature ORDER BY reading_time) AS run
    FROM corrected
)
GROUP BY name, temperature, run
HAVING reading_count >= 8
