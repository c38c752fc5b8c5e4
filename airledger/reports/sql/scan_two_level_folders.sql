SELECT object_key,
    regexp_extract(content, '[^\r\n]+') = 'name,time_nano,time_date,location_name,pm25,pm10' AS header_ok,
    CASE WHEN header_ok THEN last_row END AS row_count
FROM objects
JOIN texts USING (object_key)
LEFT JOIN (SELECT object_key, max(row_no) AS last_row FROM records GROUP BY ALL) USING (object_key)
WHERE regexp_full_match(object_key, 'pollution(/[^/_.][^/]*){2,3}') AND size_bytes > 0
