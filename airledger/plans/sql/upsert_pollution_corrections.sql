SELECT DISTINCT ON (name, reading_time) name, reading_time, location_name, pm25, pm10, uploaded_at
FROM pollution
WHERE name <> '' AND reading_time IS NOT NULL
ORDER BY name, reading_time, uploaded_at DESC, file_key DESC, line_no DESC
