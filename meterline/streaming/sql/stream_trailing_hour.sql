WITH windowed AS (
    SELECT *, time_bucket(INTERVAL 10 MINUTE, tpep_dropoff_datetime)
        + to_minutes(unnest([10, 20, 30, 40, 50, 60])) AS window_end
    FROM kept
)
SELECT window_end, pickup_borough, count(*) AS trip_count, sum(fare_amount) AS revenue,
    sum(trip_distance) / (sum(trip_duration_minutes) / 60) AS speed_mph
FROM windowed GROUP BY ALL
