SELECT city, hour_start,
    count(*) FILTER (dataset = 'pollution') AS pollution_rows,
    count(*) FILTER (dataset = 'weather') AS weather_rows,
    count(*) FILTER (dataset = 'sensor') AS sensor_rows,
    avg(pm25) FILTER (pm25 BETWEEN 0 AND 1000) AS mean_pm25,
    avg(weather_temperature) FILTER (weather_temperature BETWEEN -60 AND 60) AS mean_temperature,
    avg(weather_windspeed * 3.6e0) FILTER (weather_windspeed BETWEEN 0 AND 100) AS mean_wind_kmh,
    avg(dust) FILTER (dust BETWEEN 0 AND 1000) AS mean_dust
FROM readings
WHERE city <> '' AND hour_start IS NOT NULL
GROUP BY city, hour_start
