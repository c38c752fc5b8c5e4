SELECT file_key, lookup_date,
    count(*) FILTER (date IS NOT NULL AND CAST(date AS VARCHAR) IS DISTINCT FROM lookup_date)
        AS other_day_rows,
    count(*) FILTER (date IS NOT NULL AND own.estimated_no_people IS DISTINCT FROM given.estimated_no_people)
        AS changed_rows
FROM pollution p
JOIN lookup_dates USING (file_key)
LEFT JOIN estimates own ON own.request_date = CAST(date AS VARCHAR) AND own.city = p.city
LEFT JOIN estimates given ON given.request_date = lookup_date AND given.city = p.city
GROUP BY file_key, lookup_date
