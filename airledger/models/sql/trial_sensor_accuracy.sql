WITH stations AS (
    SELECT location_name, hour_start, avg(pm25) AS pm25
    FROM trial_readings
    WHERE pm25 BETWEEN 0 AND 1000 AND isfinite(pm25)
    GROUP BY ALL
),
days AS (
    SELECT name, location_name, CAST(hour_start AS DATE) AS date,
        CASE WHEN count(pm25) >= 18 THEN avg(dust) FILTER (pm25 IS NOT NULL) END AS y,
        CASE WHEN count(pm25) >= 18 THEN avg(pm25) END AS x
    FROM trial_sensor_hours LEFT JOIN stations USING (location_name, hour_start)
    GROUP BY ALL
),
fits AS (
    SELECT name, location_name,
        CASE WHEN var_pop(x) > 0 THEN regr_slope(y, x) END AS slope,
        CASE WHEN var_pop(x) > 0 THEN regr_intercept(y, x) END AS intercept,
        CASE WHEN var_pop(x) > 0 AND var_pop(y) > 0 THEN regr_r2(y, x) END AS r_squared,
        sqrt(avg((y - x) ^ 2)) AS error,
        sqrt(avg((y - x) ^ 2)) / nullif(avg(x), 0) AS relative_error
    FROM days
    GROUP BY name, location_name
    HAVING count(x) >= 3
)
SELECT *, slope BETWEEN 0.65 AND 1.35 AND abs(intercept) <= 5 AND r_squared >= 0.7
    AND (error <= 7 OR relative_error <= 0.3) AS meets_targets
FROM (SELECT name, location_name, count(x) AS days_compared FROM days GROUP BY ALL)
LEFT JOIN fits USING (name, location_name)
