WITH RECURSIVE passes AS (
    SELECT name, list(pm25) AS kept, count(*) AS total, 0 AS rounds FROM station_dust GROUP BY name
    UNION ALL
    SELECT name, list_filter(kept, lambda value: abs(value - mean) <= reach) AS narrowed, total, rounds + 1
    FROM (
        SELECT *, list_avg(kept) AS mean, 3 * list_stddev_pop(kept) + 1e-10 AS reach FROM passes
    )
    WHERE len(narrowed) < len(kept)
)
SELECT DISTINCT ON (name) name, len(kept) AS kept_count, total - len(kept) AS removed_count,
    list_avg(kept) AS baseline_pm25, list_stddev_pop(kept) AS spread_pm25, rounds
FROM passes
ORDER BY name, rounds DESC
