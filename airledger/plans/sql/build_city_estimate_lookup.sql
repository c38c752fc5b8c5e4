SELECT request_date, city, estimated_no_people, entry_count
FROM estimates
