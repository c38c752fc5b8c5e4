SELECT name, count(*) AS row_count, count(*) - count(date) AS undated_rows,
    count(*) FILTER (date <> folder_date) AS other_nano_day_rows,
    count(*) FILTER (CAST(date AS VARCHAR) <> key_date) AS other_path_day_rows
FROM pollution
WHERE name <> ''
GROUP BY name
