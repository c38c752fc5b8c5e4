SELECT date,
    CAST(row_number() OVER (
        PARTITION BY date ORDER BY mean_pm25 * estimated_no_people DESC, city
    ) AS INTEGER) AS position,
    city, mean_pm25, estimated_no_people, mean_pm25 * estimated_no_people AS exposure
FROM city_days JOIN daily_estimates USING (city, date)
QUALIFY position <= 5
