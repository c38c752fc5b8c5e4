WITH hours AS (
    SELECT name, date, hour_start,
        avg(pm25) FILTER (pm25 BETWEEN 0 AND 1000) AS fine,
        avg(pm10) FILTER (pm10 BETWEEN 0 AND 1000) AS coarse
    FROM pollution
    WHERE name <> '' AND reading_time IS NOT NULL
    GROUP BY ALL
),
days AS (
    SELECT name, date,
        CASE WHEN count(fine) >= 18 THEN avg(fine) END AS mean_pm25,
        CASE WHEN count(coarse) >= 18 THEN avg(coarse) END AS mean_pm10
    FROM hours
    WHERE coalesce(fine, coarse) IS NOT NULL
    GROUP BY ALL
),
banded AS (
    SELECT *,
        1 + list_sum([CAST(mean_pm25 - x > 1e-6 AS INTEGER) FOR x IN [10, 20, 25, 50, 75]]) AS fine,
        1 + list_sum([CAST(mean_pm10 - x > 1e-6 AS INTEGER) FOR x IN [20, 40, 50, 100, 150]]) AS coarse
    FROM days
)
SELECT name, date, mean_pm25, mean_pm10,
    CAST(greatest(fine, coarse) AS INTEGER) AS air_index,
    CASE WHEN fine = coarse THEN 'both' WHEN fine = air_index THEN 'pm25'
        WHEN coarse = air_index THEN 'pm10' END AS main_pollutant
FROM banded
