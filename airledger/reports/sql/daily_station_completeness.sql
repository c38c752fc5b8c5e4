WITH days AS (
    SELECT name, date, count(DISTINCT hour_start) AS hours
    FROM station_dust
    WHERE delay_hours BETWEEN 0 AND 720
    GROUP BY ALL
),
calendar AS (
    SELECT name, CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date
    FROM days GROUP BY name
)
SELECT name, date, CAST(coalesce(hours, 0) AS INTEGER) AS hours_covered, hours_covered >= 18 AS complete
FROM calendar LEFT JOIN days USING (name, date)
