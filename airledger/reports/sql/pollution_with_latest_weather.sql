WITH reports AS (
    SELECT DISTINCT ON (city, reading_time) city, reading_time, name, weather_temperature, weather_windspeed
    FROM weather
    WHERE city <> '' AND reading_time IS NOT NULL
    ORDER BY city, reading_time, uploaded_at DESC, file_key DESC, line_no DESC
),
matches AS (
    SELECT file_key, line_no, w.*
    FROM pollution p ASOF JOIN reports w ON w.city = p.city AND p.reading_time >= w.reading_time
    WHERE p.reading_time - w.reading_time <= INTERVAL 2 HOURS
)
SELECT file_key, line_no, pm25, m.reading_time AS weather_time, m.name AS weather_name,
    m.weather_temperature AS temperature, m.weather_windspeed * 3.6e0 AS wind_speed_kmh
FROM pollution_readings LEFT JOIN matches m USING (file_key, line_no)
