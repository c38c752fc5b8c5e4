-- The normal equations of the values measured from their city's mean, solved by Cramer's rule.
WITH climate AS (
    SELECT city, date,
        avg(weather_windspeed) FILTER (weather_windspeed BETWEEN 0 AND 100) AS wind,
        avg(weather_temperature) FILTER (weather_temperature BETWEEN -60 AND 60) AS heat
    FROM weather GROUP BY ALL
),
observed AS (
    SELECT city, mean_pm25, ln(estimated_no_people) AS crowd, wind, heat
    FROM city_days JOIN climate USING (city, date) JOIN daily_estimates USING (city, date)
    WHERE estimated_no_people > 0 AND wind IS NOT NULL AND heat IS NOT NULL
),
centred AS (
    SELECT mean_pm25 - avg(mean_pm25) OVER own AS y, crowd - avg(crowd) OVER own AS a,
        wind - avg(wind) OVER own AS b, heat - avg(heat) OVER own AS c
    FROM observed
    WINDOW own AS (PARTITION BY city)
),
sums AS (
    SELECT count(*) AS observations,
        sum(a * a) AS aa, sum(a * b) AS ab, sum(a * c) AS ac, sum(b * b) AS bb, sum(b * c) AS bc,
        sum(c * c) AS cc, sum(a * y) AS ay, sum(b * y) AS by_, sum(c * y) AS cy
    FROM centred
),
cofactors AS (
    SELECT *, bb * cc - bc * bc AS i11, ac * bc - ab * cc AS i12, ab * bc - ac * bb AS i13,
        aa * cc - ac * ac AS i22, ab * ac - aa * bc AS i23, aa * bb - ab * ab AS i33,
        aa * i11 + ab * i12 + ac * i13 AS determinant
    FROM sums
)
SELECT term,
    CASE WHEN least(aa, bb, cc) > 1e-18 AND determinant > 1e-12 * aa * bb * cc
        THEN numerator / determinant END AS coefficient,
    observations
FROM (
    SELECT *, unnest(['log_visitors', 'wind', 'temperature']) AS term,
        unnest([
            i11 * ay + i12 * by_ + i13 * cy,
            i12 * ay + i22 * by_ + i23 * cy,
            i13 * ay + i23 * by_ + i33 * cy
        ]) AS numerator
    FROM cofactors
)
