WITH named AS (
    SELECT *, list_transform(header, lambda name: lower(name)) AS names,
        list_transform(cells, lambda cell: TRY_CAST(regexp_extract(
            cell, '^ *([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?) *$', 1
        ) AS DOUBLE)) AS numbers
    FROM file_rows
)
SELECT substr(object_key, 11) AS file_key, row_no AS line_no,
    make_timestamp(epoch_us(modified_at)) AS uploaded_at,
    cells[list_position(names, 'name')] AS name,
    cells[list_position(names, 'time_nano')] AS time_nano,
    cells[list_position(names, 'time_date')] AS time_date,
    cells[list_position(names, 'location_name')] AS location_name,
    numbers[list_position(names, 'location_latitude')] AS location_latitude,
    numbers[list_position(names, 'location_longitude')] AS location_longitude,
    numbers[list_position(names, 'pm25')] AS pm25,
    numbers[list_position(names, 'pm10')] AS pm10
FROM named JOIN stored_objects USING (object_key)
