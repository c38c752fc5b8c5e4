SELECT object_key, row_no,
    cells[list_position(header, 'name')] AS name,
    cells[list_position(header, 'time_nano')] AS time_nano,
    cells[list_position(header, 'time_date')] AS time_date,
    cells[list_position(header, 'location_name')] AS location_name,
    cells[list_position(header, 'pm25')] AS pm25,
    cells[list_position(header, 'pm10')] AS pm10,
    cells[list_position(header, 'firmware')] AS firmware
FROM file_rows
