SELECT *, CAST(count(*) OVER last_day AS INTEGER) AS hours_present,
    CASE WHEN count(*) OVER last_day >= 18 THEN avg(hourly_pm25) OVER last_day END AS rolling_pm25
FROM station_hours
WINDOW last_day AS (PARTITION BY name ORDER BY hour_start RANGE INTERVAL 23 HOURS PRECEDING)
