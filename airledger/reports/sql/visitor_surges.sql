SELECT today.*, median(CAST(earlier.estimated_no_people AS DOUBLE)) AS baseline
FROM daily_estimates today
JOIN daily_estimates earlier
    ON earlier.city = today.city AND earlier.date BETWEEN today.date - 28 AND today.date - 1
GROUP BY today.city, today.date, today.estimated_no_people
HAVING count(*) >= 14 AND baseline > 0 AND today.estimated_no_people >= 2 * baseline
