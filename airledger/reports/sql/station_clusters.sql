WITH RECURSIVE reached AS (
    SELECT name, name AS other FROM positions
    UNION
    SELECT name, name_b FROM reached JOIN near ON name_a = other
)
SELECT name, min(other) AS cluster_name, count(*) AS cluster_size
FROM reached
GROUP BY name
