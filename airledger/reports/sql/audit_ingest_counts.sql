SELECT dataset, count(file_key) AS row_count, count(DISTINCT file_key) AS file_count,
    count(file_key) - count(folder_date) AS null_date_count
FROM (VALUES ('weather'), ('sensor'), ('pollution')) feeds (dataset)
LEFT JOIN readings USING (dataset)
GROUP BY dataset
