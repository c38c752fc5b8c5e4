SELECT request_date, city, estimated_no_people, poll_id
FROM current_estimates
