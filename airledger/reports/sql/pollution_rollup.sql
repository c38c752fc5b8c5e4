SELECT
    CASE grouping(country, city, date) WHEN 0 THEN 'day' WHEN 1 THEN 'city' WHEN 3 THEN 'country'
        ELSE 'all' END AS level,
    country, city, date, count(*) AS reading_count, count(DISTINCT nullif(name, '')) AS station_count,
    avg(pm25) AS mean_pm25, max(pm25) AS max_pm25
FROM (SELECT *, nullif(address[3], '') AS country FROM city_dust)
GROUP BY ROLLUP (country, city, date)
HAVING count(*) > 0
