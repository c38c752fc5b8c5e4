SELECT city, date, count(*) AS reading_count, count(DISTINCT nullif(name, '')) AS station_count,
    avg(pm25) AS mean_pm25, max(pm25) AS max_pm25, estimated_no_people
FROM city_dust LEFT JOIN daily_estimates USING (city, date)
GROUP BY city, date, estimated_no_people
