WITH medians AS (
    SELECT name, date, median(pm25) AS day_median FROM station_dust GROUP BY ALL HAVING count(*) >= 12
),
spreads AS (
    SELECT name, date, day_median, median(abs(pm25 - day_median)) AS day_mad
    FROM station_dust JOIN medians USING (name, date)
    GROUP BY ALL
)
SELECT file_key, line_no, name, pm25, day_median, day_mad
FROM station_dust JOIN spreads USING (name, date)
WHERE day_mad > 0 AND pm25 - day_median > 6 * day_mad
