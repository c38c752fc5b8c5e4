SELECT name_a, name_b, distance_km
FROM near
WHERE name_a < name_b
