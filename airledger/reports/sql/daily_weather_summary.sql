SELECT name, date, count(*) AS reading_count,
    min(celsius) AS min_temperature, max(celsius) AS max_temperature, avg(celsius) AS mean_temperature,
    avg(kmh) AS mean_wind_kmh, max(kmh) AS max_wind_kmh
FROM (
    SELECT name, date,
        CASE WHEN weather_temperature BETWEEN -60 AND 60 THEN weather_temperature END AS celsius,
        CASE WHEN weather_windspeed BETWEEN 0 AND 100 THEN weather_windspeed * 3.6e0 END AS kmh
    FROM weather
    WHERE name <> '' AND date IS NOT NULL
)
GROUP BY name, date
