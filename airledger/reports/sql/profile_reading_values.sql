WITH ranges (dataset, column_name, low, high) AS (
    VALUES
        ('weather', 'weather_temperature', -60, 60), ('weather', 'weather_windspeed', 0, 100),
        ('weather', 'weather_winddeg', 0, 360), ('weather', 'weather_humidity', 0, 100),
        ('sensor', 'temperature', -60, 60), ('sensor', 'humidity', 0, 100), ('sensor', 'dust', 0, 1000),
        ('pollution', 'pm25', 0, 1000), ('pollution', 'pm10', 0, 1000)
),
measured AS (
    SELECT dataset, column_name, line_no, value
    FROM stacked UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        weather_temperature, weather_windspeed, weather_winddeg, weather_humidity,
        temperature, humidity, dust, pm25, pm10
    ))
)
SELECT dataset, column_name,
    count(line_no) - count(value) AS null_count,
    count(*) FILTER (isnan(value)) AS nan_count,
    count(*) FILTER (NOT isnan(value) AND value NOT BETWEEN low AND high) AS out_of_range_count,
    count(*) FILTER (value BETWEEN low AND high) AS valid_count,
    min(value) FILTER (value BETWEEN low AND high) AS min_value,
    max(value) FILTER (value BETWEEN low AND high) AS max_value,
    avg(value) FILTER (value BETWEEN low AND high) AS mean_value
FROM ranges LEFT JOIN measured USING (dataset, column_name)
GROUP BY dataset, column_name
