SELECT dataset, CAST(CAST(uploaded_at AS DATE) - date AS INTEGER) AS days_late, count(*) AS row_count,
    count(DISTINCT file_key) AS file_count,
    count(*) / sum(count(*)) OVER (PARTITION BY dataset) AS share
FROM readings
GROUP BY dataset, days_late
