SELECT dataset, file_key, count(*) AS row_count, count(*) - count(folder_date) AS null_date_count,
    count(DISTINCT folder_date) AS date_count,
    min(folder_date) AS first_date, max(folder_date) AS last_date
FROM readings
GROUP BY dataset, file_key
