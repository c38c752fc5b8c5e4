SELECT *, date_diff('second', last_seen, next_seen) AS gap_seconds
FROM (
    SELECT name, reading_time AS last_seen,
        lead(reading_time) OVER (PARTITION BY name ORDER BY reading_time) AS next_seen
    FROM sensors
    WHERE name <> '' AND delay_hours BETWEEN 0 AND 720
)
WHERE gap_seconds > 3600
