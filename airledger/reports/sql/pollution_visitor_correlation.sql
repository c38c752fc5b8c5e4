SELECT city, count(*) AS day_count,
    CASE WHEN day_count >= 3 AND count(DISTINCT round(mean_pm25, 10)) > 1
        AND count(DISTINCT estimated_no_people) > 1
    THEN corr(mean_pm25, estimated_no_people) END AS correlation
FROM city_days JOIN daily_estimates USING (city, date)
GROUP BY city
