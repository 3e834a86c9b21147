WITH hours AS (
    SELECT pulocationid, date_trunc('hour', tpep_pickup_datetime) AS hour_start,
        count(*) AS trip_count
    FROM kept WHERE pulocationid IS NOT NULL GROUP BY ALL
), looking_back AS (
    SELECT *, hour_start - to_days(unnest([7, 14, 21, 28])) AS earlier_hour FROM hours
)
SELECT h.pulocationid, h.hour_start, h.trip_count,
    coalesce(sum(e.trip_count), 0) / 4 AS expected,
    (h.trip_count - expected) / sqrt(expected + 1) AS score
FROM looking_back h
LEFT JOIN hours e ON e.pulocationid = h.pulocationid AND e.hour_start = earlier_hour
WHERE earlier_hour::DATE IN (SELECT pickup_date FROM kept)
GROUP BY h.pulocationid, h.hour_start, h.trip_count
HAVING count(*) = 4 AND score >= 3
