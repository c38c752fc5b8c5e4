WITH hours AS (
    SELECT name, hour_start, avg(dust) AS dust, count(*) AS reading_count
    FROM sensors
    WHERE name <> '' AND hour_start IS NOT NULL AND dust BETWEEN 0 AND 1000
    GROUP BY ALL
),
spans AS (
    SELECT *, date_diff('hour', hour_start, lead(hour_start) OVER timeline) AS span,
        lead(dust) OVER timeline AS next_dust
    FROM hours
    WINDOW timeline AS (PARTITION BY name ORDER BY hour_start)
)
SELECT * FROM hours
UNION ALL
SELECT name, hour_start + to_hours(step), dust + (next_dust - dust) * step / span, 0
FROM spans JOIN range(1, 7) steps (step) ON step < span
WHERE span <= 7
