WITH judged AS (
    SELECT download_id, status,
        list_filter(
            ['name', 'time_date', 'weather_temperature', 'weather_windSpeed'],
            lambda wanted: NOT list_contains(coalesce(cells, []), wanted)
        ) AS lacking
    FROM (SELECT DISTINCT download_id, status FROM weather_downloads)
    LEFT JOIN (SELECT * FROM records WHERE row_no = 0) USING (download_id)
)
SELECT download_id,
    CASE
        WHEN status IS NULL THEN 'no answer'
        WHEN status >= 400 THEN 'HTTP ' || status
        WHEN len(lacking) > 0 THEN 'header lacks ' || array_to_string(lacking, ', ')
    END AS problem,
    CASE WHEN problem IS NULL THEN last_row END AS row_count
FROM judged
LEFT JOIN (SELECT download_id, max(row_no) AS last_row FROM records GROUP BY ALL) USING (download_id)
