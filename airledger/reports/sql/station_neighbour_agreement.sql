WITH RECURSIVE reached AS (
    SELECT name, name AS other FROM positions
    UNION
    SELECT name, name_b FROM reached JOIN near ON name_a = other
),
hours AS (
    SELECT * FROM station_hours
    JOIN (SELECT name, min(other) AS cluster_name FROM reached GROUP BY name) USING (name)
),
compared AS (
    SELECT own.name, cluster_name, own.hourly_pm25 - avg(rest.hourly_pm25) AS difference
    FROM hours own JOIN hours rest USING (cluster_name, hour_start)
    WHERE rest.name <> own.name
    GROUP BY own.name, cluster_name, hour_start, own.hourly_pm25
)
SELECT name, cluster_name, count(*) AS hours_compared, avg(difference) AS bias_pm25,
    avg(abs(difference)) AS error_pm25
FROM compared
GROUP BY name, cluster_name
