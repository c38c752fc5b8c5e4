SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY id) AS INTEGER) AS position,
    id, title, completed
FROM todos
WHERE user_id IN (SELECT user_id FROM todo_lookups)
QUALIFY position <= 4
