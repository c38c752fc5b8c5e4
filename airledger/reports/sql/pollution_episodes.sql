SELECT city, min(date) AS start_date, max(date) AS end_date, CAST(count(*) AS INTEGER) AS day_count,
    max(mean_pm25) AS peak_pm25
FROM (
    SELECT *, date - CAST(row_number() OVER (PARTITION BY city ORDER BY date) AS INTEGER) AS run
    FROM city_days
    WHERE mean_pm25 > 25
)
GROUP BY city, run
HAVING day_count >= 2
