SELECT file_key, line_no, pm25, substr(time_date, 1, 10) AS date, p.city, estimated_no_people
FROM pollution p
LEFT JOIN estimates e ON e.request_date = substr(time_date, 1, 10) AND e.city = p.city
