WITH sites AS (
    SELECT date, location_latitude AS lat, location_longitude AS lon, avg(pm25) AS value
    FROM dust
    WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND (lat <> 0 OR lon <> 0)
    GROUP BY ALL
),
-- A generous box of grid points around each site; near a pole, whole rings.
rings AS (
    SELECT *,
        CASE WHEN abs(lat) > 89 THEN 9000 ELSE CAST(2 + 3 / cos(radians(lat)) AS INTEGER) END AS reach,
        CAST(lat * 50 AS INTEGER) + unnest(range(-3, 4)) AS lat_index
    FROM sites
),
points AS (
    SELECT *,
        (CAST(lon * 50 AS INTEGER) + unnest(range(-reach, reach)) + 27000) % 18000 - 9000 AS lon_index
    FROM rings
    WHERE abs(lat_index) < 4500
),
distances AS (
    SELECT *, 2 * 6371 * asin(sqrt(least(1,
        sin(radians(lat_index / 50 - lat) / 2) ^ 2
        + cos(radians(lat)) * cos(radians(lat_index / 50)) * sin(radians(lon_index / 50 - lon) / 2) ^ 2
    ))) AS km
    FROM points
)
SELECT date, CAST(lat_index AS INTEGER) AS lat_index, CAST(lon_index AS INTEGER) AS lon_index,
    count(*) AS site_count,
    sum(value / greatest(km, 0.1) ^ 2) / sum(1 / greatest(km, 0.1) ^ 2) AS pm25
FROM distances
WHERE km <= 5
GROUP BY ALL
