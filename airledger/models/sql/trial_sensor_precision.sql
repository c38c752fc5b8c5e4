WITH days AS (
    SELECT name, location_name, CAST(hour_start AS DATE) AS date, avg(dust) AS dust
    FROM trial_sensor_hours
    GROUP BY ALL
    HAVING count(*) >= 18
),
compared AS (
    SELECT *, count(*) OVER day AS n, dust - avg(dust) OVER day AS difference
    FROM days
    WINDOW day AS (PARTITION BY location_name, date)
    QUALIFY n > 1
)
SELECT location_name, count(DISTINCT date) AS days_compared, max(n) AS most_sensors,
    sqrt(sum(difference ^ 2) / (count(dust) - days_compared)) AS deviation,
    deviation / nullif(avg(dust), 0) AS relative_deviation,
    deviation <= 5 OR relative_deviation <= 0.3 AS meets_targets
FROM (SELECT DISTINCT location_name FROM trial_sensor_hours) LEFT JOIN compared USING (location_name)
GROUP BY location_name
