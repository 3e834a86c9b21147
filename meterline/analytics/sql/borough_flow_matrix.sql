WITH flows AS (
    SELECT pickup_borough, dropoff_borough, count(*) AS trip_count, avg(fare_amount) AS avg_fare,
        avg(trip_distance) AS avg_distance, avg(trip_duration_minutes) AS avg_duration,
        count(*) / sum(count(*)) OVER (PARTITION BY pickup_borough) AS pickup_share
    FROM kept GROUP BY pickup_borough, dropoff_borough
)
SELECT there.*, coalesce(back.trip_count, 0) AS return_trips
FROM flows there
LEFT JOIN flows back ON back.pickup_borough IS NOT DISTINCT FROM there.dropoff_borough
    AND back.dropoff_borough IS NOT DISTINCT FROM there.pickup_borough
