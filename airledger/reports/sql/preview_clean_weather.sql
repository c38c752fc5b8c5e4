SELECT CAST(row_number() OVER (ORDER BY file_key, line_no) AS INTEGER) AS position,
    name, datetime_iso, temperature, wind_speed_kmh
FROM cleaned
WHERE file_key IS NOT NULL
QUALIFY position <= 10
