SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, name) AS INTEGER) AS position, name,
    count(*) AS row_count, CAST(sum(count(*)) OVER () AS BIGINT) AS total_rows
FROM pollution_readings
WHERE name <> ''
GROUP BY name
QUALIFY position <= 10
