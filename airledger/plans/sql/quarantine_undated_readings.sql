SELECT dataset, file_key, line_no, raw_time,
    CASE
        WHEN coalesce(raw_time, '') = '' THEN 'missing'
        WHEN regexp_replace(raw_time, '[0-9]', '0', 'g') = '0000-00-00 00:00:00' THEN 'impossible'
        WHEN dataset = 'pollution' AND regexp_full_match(raw_time, '[0-9]+') THEN 'impossible'
        ELSE 'format'
    END AS reason
FROM readings
WHERE folder_date IS NULL
