SELECT request_id, object_key,
    CASE
        WHEN body IS NULL THEN 'missing'
        WHEN TRY(decode(body)) IS NULL THEN 'not_utf8'
        ELSE 'ok'
    END AS outcome,
    TRY(decode(body)) AS content
FROM (SELECT DISTINCT * FROM object_requests)
LEFT JOIN stored_objects USING (object_key)
