SELECT date, count(*) AS row_count,
    count(*) FILTER (outcome = 1) AS no_city,
    count(*) FILTER (outcome = 2) AS no_answer,
    count(*) FILTER (outcome = 3) AS unknown_city,
    count(*) FILTER (outcome = 4) AS null_estimate,
    count(*) FILTER (outcome = 5) AS matched
FROM (
    SELECT date,
        CASE
            WHEN coalesce(p.city, '') = '' THEN 1
            WHEN a.request_date IS NULL THEN 2
            WHEN e.city IS NULL THEN 3
            WHEN estimated_no_people IS NULL THEN 4
            ELSE 5
        END AS outcome
    FROM pollution p
    LEFT JOIN (SELECT request_date FROM answers WHERE usable AND poll_id IS NULL) a
        ON a.request_date = CAST(date AS VARCHAR)
    LEFT JOIN estimates e ON e.request_date = a.request_date AND e.city = p.city
)
GROUP BY date
