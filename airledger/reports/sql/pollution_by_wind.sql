WITH wind AS (
    SELECT DISTINCT ON (city, hour_start) city, hour_start,
        ['N', 'NE', 'E', 'SE', 'S', 'SW', 'W', 'NW', 'N'][CAST(floor((weather_winddeg + 22.5) / 45) AS INTEGER) + 1]
            AS sector
    FROM weather
    WHERE weather_winddeg BETWEEN 0 AND 360
    ORDER BY city, hour_start, reading_time DESC, uploaded_at DESC, file_key DESC, line_no DESC
)
SELECT city, sector, count(*) AS reading_count, avg(pm25) AS mean_pm25
FROM city_dust JOIN wind USING (city, hour_start)
GROUP BY city, sector
