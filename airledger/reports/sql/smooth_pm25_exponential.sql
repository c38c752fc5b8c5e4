WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY name ORDER BY hour_start) AS step FROM station_hours
),
smoothed AS (
    SELECT *, hourly_pm25 AS smoothed_pm25 FROM numbered WHERE step = 1
    UNION ALL
    SELECT n.*, 0.2e0 * n.hourly_pm25 + 0.8e0 * s.smoothed_pm25
    FROM smoothed s JOIN numbered n ON n.name = s.name AND n.step = s.step + 1
)
SELECT name, hour_start, hourly_pm25, smoothed_pm25 FROM smoothed
