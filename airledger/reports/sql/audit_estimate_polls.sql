WITH counted AS (
    SELECT poll_id, count(*) AS listed, count(city) AS named, count(DISTINCT city) AS names
    FROM entries GROUP BY poll_id
)
SELECT request_date, count(*) AS polls,
    count(*) FILTER (status IS NULL OR status >= 400) AS failed,
    count(*) FILTER (status < 400 AND NOT usable) AS malformed,
    count(*) FILTER (usable AND (payload ->> 'for_date') <> request_date) AS wrong_date,
    CAST(coalesce(sum(listed), 0) AS BIGINT) AS entries,
    CAST(coalesce(sum(listed - named), 0) AS BIGINT) AS nameless_entries,
    CAST(coalesce(sum(named - names), 0) AS BIGINT) AS repeated_entries
FROM answers LEFT JOIN counted USING (poll_id)
WHERE poll_id IS NOT NULL
GROUP BY request_date
