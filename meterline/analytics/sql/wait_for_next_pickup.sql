WITH waits AS (
    SELECT d.dolocationid, hour(d.tpep_dropoff_datetime)::INTEGER AS dropoff_hour,
        CASE WHEN p.pickup_second - d.dropoff_second <= 3600
            THEN p.pickup_second - d.dropoff_second END AS wait
    FROM kept d
    ASOF LEFT JOIN kept p ON p.pulocationid = d.dolocationid AND d.dropoff_second < p.pickup_second
    WHERE d.dolocationid IS NOT NULL
)
SELECT dolocationid, dropoff_hour, count(*) AS dropoffs, count(wait) AS matched_dropoffs,
    avg(wait) AS avg_wait_seconds, max(wait) AS max_wait_seconds
FROM waits GROUP BY ALL
