-- DuckDB's levenshtein counts bytes, so each pair is first respelled with one byte per character.
WITH known AS (SELECT DISTINCT city AS suggestion FROM estimates),
strange AS (
    SELECT city, count(*) AS row_count
    FROM pollution
    WHERE city <> '' AND city NOT IN (SELECT suggestion FROM known)
    GROUP BY city
),
pairs AS (
    SELECT city, suggestion,
        string_split(lower(city), '') AS a, string_split(lower(suggestion), '') AS b,
        list_distinct(a || b) AS letters,
        CAST(levenshtein(
            array_to_string(list_transform(a, lambda c: chr(list_position(letters, c))), ''),
            array_to_string(list_transform(b, lambda c: chr(list_position(letters, c))), '')
        ) AS INTEGER) AS distance
    FROM strange JOIN known ON abs(length(city) - length(suggestion)) <= 2
)
SELECT DISTINCT ON (city) city, row_count, suggestion, distance
FROM strange LEFT JOIN (SELECT * FROM pairs WHERE distance <= 2) USING (city)
ORDER BY city, distance, suggestion
