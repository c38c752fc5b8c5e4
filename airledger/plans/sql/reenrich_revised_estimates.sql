SELECT file_key, line_no, n.request_date AS date, p.city,
    o.estimated_no_people AS old_estimate, n.estimated_no_people AS new_estimate
FROM pollution p
JOIN current_estimates n ON n.request_date = substr(time_date, 1, 10) AND n.city = p.city
LEFT JOIN estimates o ON o.request_date = n.request_date AND o.city = n.city
WHERE old_estimate IS DISTINCT FROM new_estimate
