-- What the statements in the sql/ folders share. Times are UTC timestamps without a zone.
WITH stacked AS NOT MATERIALIZED (
    SELECT 'pollution' AS dataset, time_nano AS raw_time, * FROM pollution_readings
    UNION ALL BY NAME SELECT 'weather' AS dataset, time_date AS raw_time, * FROM weather_readings
    UNION ALL BY NAME SELECT 'sensor' AS dataset, time_date AS raw_time, * FROM sensor_readings
),
readings AS NOT MATERIALIZED (
    SELECT
        stacked.* REPLACE (make_timestamp(epoch_us(uploaded_at)) AS uploaded_at),
        CASE WHEN strftime(TRY_CAST(time_date AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = time_date
            AND length(time_date) = 19 AND time_date >= '0001'
            THEN TRY_CAST(time_date AS TIMESTAMP) END AS reading_time,
        CAST(reading_time AS DATE) AS date,
        date_trunc('hour', reading_time) AS hour_start,
        (epoch_us(stacked.uploaded_at) - epoch_us(reading_time)) / 3600e6 AS delay_hours,
        CASE
            WHEN dataset = 'pollution' AND regexp_full_match(raw_time, '[0-9]+')
                THEN DATE '1970-01-01' + CAST(TRY_CAST(raw_time AS BIGINT) // 86400000000000 AS INTEGER)
            WHEN strftime(TRY_CAST(raw_time AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = raw_time
                AND length(raw_time) = 19 AND raw_time >= '0001'
                THEN CAST(TRY_CAST(raw_time AS TIMESTAMP) AS DATE)
        END AS folder_date,
        list_transform(
            string_split(location_name, ','),
            lambda piece: regexp_replace(piece, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')
        ) AS address,
        address[2] AS city,
        nullif(regexp_extract(file_key, 'date=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '') AS key_date
    FROM stacked
),
pollution AS (SELECT * FROM readings WHERE dataset = 'pollution'),
weather AS (SELECT * FROM readings WHERE dataset = 'weather'),
sensors AS (SELECT * FROM readings WHERE dataset = 'sensor'),
dust AS (SELECT * FROM pollution WHERE reading_time IS NOT NULL AND pm25 BETWEEN 0 AND 1000),
city_dust AS (SELECT * FROM dust WHERE city <> ''),
station_dust AS (SELECT * FROM dust WHERE name <> ''),
city_days AS (SELECT city, date, avg(pm25) AS mean_pm25 FROM city_dust GROUP BY ALL),
station_hours AS (SELECT name, hour_start, avg(pm25) AS hourly_pm25 FROM station_dust GROUP BY ALL),
trial_rows AS (
    SELECT * REPLACE (lower(trim(name, ' ')) AS name)
    FROM (
        SELECT 'sensor' AS dataset, * FROM trial_sensor_readings
        UNION ALL BY NAME SELECT 'pollution' AS dataset, * FROM trial_pollution_readings
    )
),
trial_sites AS (
    SELECT DISTINCT ON (dataset, name) dataset, name, location_name AS site
    FROM trial_rows
    WHERE name <> '' AND location_name <> ''
    GROUP BY dataset, name, location_name
    ORDER BY dataset, name, count(*) DESC, location_name DESC
),
trial_readings AS (
    SELECT name, coalesce(site, location_name) AS location_name, dust, pm25,
        date_trunc('hour', TRY_CAST(time_date AS TIMESTAMP)) AS hour_start
    FROM trial_rows LEFT JOIN trial_sites USING (dataset, name)
    WHERE coalesce(site, location_name) <> '' AND length(time_date) = 19
        AND strftime(TRY_CAST(time_date AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = time_date
        AND (epoch_us(uploaded_at) - epoch_us(TRY_CAST(time_date AS TIMESTAMP))) / 3600e6
            BETWEEN 0 AND 720
),
trial_sensor_hours AS (
    SELECT name, location_name, hour_start, avg(dust) AS dust
    FROM trial_readings
    WHERE name <> '' AND dust BETWEEN 0 AND 1000 AND isfinite(dust)
    GROUP BY ALL
),
fixes AS (
    SELECT *, location_latitude AS latitude, location_longitude AS longitude
    FROM pollution
    WHERE name <> '' AND delay_hours BETWEEN 0 AND 720
        AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
        AND (latitude <> 0 OR longitude <> 0)
),
positions AS (
    SELECT DISTINCT ON (name) name, radians(latitude) AS lat, radians(longitude) AS lon
    FROM fixes
    ORDER BY name, reading_time DESC, uploaded_at DESC, file_key DESC, line_no DESC
),
near AS (
    SELECT a.name AS name_a, b.name AS name_b,
        2 * 6371 * asin(sqrt(least(1,
            sin((b.lat - a.lat) / 2) ^ 2 + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ^ 2
        ))) AS distance_km
    FROM positions a JOIN positions b ON b.lat BETWEEN a.lat - 0.001 AND a.lat + 0.001
    WHERE distance_km <= 1
),
lookup_dates AS (
    SELECT DISTINCT ON (file_key)
        file_key, coalesce(key_date, nullif(substr(time_date, 1, 10), '')) AS lookup_date
    FROM pollution
    ORDER BY file_key, line_no
),

-- The estimate service: first answers, which have no poll_id, and later polls.
calls AS NOT MATERIALIZED (
    SELECT request_date, status, body FROM estimate_responses
    UNION ALL BY NAME SELECT DISTINCT * FROM estimate_polls
),
answers AS (
    SELECT *,
        CASE WHEN status < 400 AND json_valid(body) THEN CAST(body AS JSON) END AS payload,
        coalesce(json_extract(payload, '$.info[*]'), []) AS info,
        coalesce(
            json_type(payload) = 'OBJECT'
            AND coalesce(json_type(payload, '$.for_date'), 'NULL') IN ('NULL', 'VARCHAR')
            AND coalesce(json_type(payload, '$.info'), 'NULL') IN ('NULL', 'ARRAY')
            AND len(list_filter(info, lambda entry: NOT (
                json_type(entry) = 'OBJECT'
                AND coalesce(json_type(entry, '$.name'), 'NULL') IN ('NULL', 'VARCHAR')
                AND (
                    coalesce(json_type(entry, '$.estimated_no_people'), 'NULL') = 'NULL'
                    OR json_type(entry, '$.estimated_no_people') IN ('BIGINT', 'UBIGINT')
                    AND TRY_CAST((entry ->> 'estimated_no_people') AS BIGINT) IS NOT NULL
                )
            ))) = 0,
            false
        ) AS usable
    FROM calls
),
entries AS (
    SELECT request_date, poll_id, fetched_at, for_date, entry_no, (entry ->> 'name') AS city,
        CAST((entry ->> 'estimated_no_people') AS BIGINT) AS estimated_no_people
    FROM (
        SELECT request_date, poll_id, fetched_at, (payload ->> 'for_date') AS for_date,
            unnest(info) AS entry, CAST(generate_subscripts(info, 1) AS INTEGER) AS entry_no
        FROM answers WHERE usable
    )
),
estimates AS (
    SELECT request_date, city, estimated_no_people,
        count(*) OVER (PARTITION BY request_date, city) AS entry_count
    FROM entries
    WHERE poll_id IS NULL AND city IS NOT NULL
    QUALIFY entry_no = max(entry_no) OVER (PARTITION BY request_date, city)
),
daily_estimates AS (
    SELECT city, TRY_CAST(request_date AS DATE) AS date, estimated_no_people
    FROM estimates
    WHERE CAST(date AS VARCHAR) = request_date AND estimated_no_people IS NOT NULL
),
current_estimates AS (
    SELECT DISTINCT ON (request_date, city) request_date, city, estimated_no_people, poll_id
    FROM entries
    WHERE city IS NOT NULL
    ORDER BY request_date, city, fetched_at DESC NULLS LAST, poll_id DESC, entry_no DESC
),

-- Whole files: the bucket's pollution folder and the weather downloads, cut into cells.
objects AS (
    SELECT object_key, body, octet_length(body) AS size_bytes,
        CASE
            WHEN object_key LIKE '%/' THEN 'folder'
            WHEN object_key LIKE '%.parquet' THEN 'parquet'
            WHEN regexp_matches(object_key, '/[_.]') THEN 'hidden'
            WHEN size_bytes = 0 THEN 'empty'
        END AS skip_reason,
        nullif(regexp_extract(object_key, 'date=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '') AS key_date,
        TRY(decode(body)) IS NOT NULL AS is_utf8
    FROM stored_objects
    WHERE starts_with(object_key, 'pollution/')
),
texts AS (
    -- A body that isn't UTF-8 is decoded character by character, from its \xNN spelling.
    SELECT object_key, download_id,
        regexp_replace(coalesce(TRY(decode(body)), array_to_string(list_transform(
            regexp_extract_all(
                CAST(body AS VARCHAR),
                '[^\\]+|\\x(?:[CD].(?:\\x[89AB].)?|E.(?:\\x[89AB].){0,2}|F[0-4](?:\\x[89AB].){0,3}|..)'
            ),
            lambda piece: coalesce(TRY(decode(CAST(piece AS BLOB))), chr(65533))
        ), '')), '^\x{FEFF}', '') AS content
    FROM (
        SELECT object_key, body FROM objects
        UNION ALL BY NAME SELECT DISTINCT download_id, body FROM weather_downloads WHERE status < 400
    )
),
records AS (
    SELECT object_key, download_id, row_no,
        list_transform(
            regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
            lambda cell: CASE WHEN cell LIKE '"%' THEN replace(cell[2:-2], '""', '"') ELSE cell END
        ) AS cells
    FROM (
        SELECT object_key, download_id, unnest(lines) AS line, generate_subscripts(lines, 1) - 1 AS row_no
        FROM (SELECT *, regexp_extract_all(content, '(?:"[^"]*"|[^\r\n])+') AS lines FROM texts)
    )
),
files AS (
    SELECT objects.* EXCLUDE (body), coalesce(cells, []) AS header,
        CASE
            WHEN NOT is_utf8 THEN 'not_utf8'
            WHEN key_date IS NULL AND NOT list_contains(header, 'time_date') THEN 'no_date'
            WHEN NOT list_contains(header, 'location_name') THEN 'no_location_name'
        END AS problem
    FROM objects LEFT JOIN (SELECT * FROM records WHERE row_no = 0) USING (object_key)
    WHERE skip_reason IS NULL
),
file_rows AS (
    SELECT files.*, row_no, list_transform(cells, lambda cell: nullif(cell, '')) AS cells
    FROM files JOIN records USING (object_key)
    WHERE is_utf8 AND row_no > 0
),
downloaded AS (
    SELECT download_id,
        nullif(r.cells[list_position(h.cells, 'name')], '') AS name,
        r.cells[list_position(h.cells, 'time_date')] AS time_date,
        list_transform(
            ['weather_temperature', 'weather_windSpeed'],
            lambda wanted: TRY_CAST(regexp_extract(
                r.cells[list_position(h.cells, wanted)],
                '^ *([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?) *$', 1
            ) AS DOUBLE)
        ) AS numbers,
        numbers[1] AS weather_temperature,
        numbers[2] AS weather_windspeed
    FROM records r JOIN records h USING (download_id)
    WHERE h.row_no = 0 AND r.row_no > 0
        AND list_has_all(h.cells, ['name', 'time_date', 'weather_temperature', 'weather_windSpeed'])
),

-- Cleaned weather: rows of the table have a file_key, downloaded ones a download_id.
cleaned AS NOT MATERIALIZED (
    SELECT file_key, line_no, download_id, name,
        regexp_extract(
            time_date,
            '^ *([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]((?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])'
                || '(?:\.[0-9]+)?(?:Z|([+-])([01][0-9]|2[0-3]):([0-5][0-9]))?)? *$',
            ['day', 'clock', 'sign', 'hours', 'minutes']
        ) AS iso,
        CASE WHEN iso['day'] NOT LIKE '0000%' THEN strftime(
            TRY_CAST(trim(iso['day'] || ' ' || iso['clock']) AS TIMESTAMP) - to_minutes(coalesce(
                TRY_CAST(iso['sign'] || iso['hours'] AS INTEGER) * 60
                    + TRY_CAST(iso['sign'] || iso['minutes'] AS INTEGER),
                0
            )),
            '%Y-%m-%dT%H:%M:%S'
        ) END AS datetime_iso,
        weather_temperature AS temperature,
        weather_windspeed * CAST(3.6 AS DOUBLE) AS wind_speed_kmh
    FROM (SELECT * FROM weather_readings UNION ALL BY NAME SELECT * FROM downloaded)
)
