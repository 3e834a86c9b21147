WITH fleets AS (
    SELECT 'main' AS fleet, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid,
        passenger_count::DOUBLE AS passenger_count, trip_distance, fare_amount
    FROM trips
    UNION ALL
    SELECT 'outer', lpep_pickup_datetime, lpep_dropoff_datetime, pulocationid,
        passenger_count, trip_distance, fare_amount::DOUBLE
    FROM outer_trips
), counted AS (
    SELECT *,
        epoch(date_trunc('second', tpep_dropoff_datetime) - date_trunc('second', tpep_pickup_datetime))
            / 60 AS minutes
    FROM fleets
    WHERE trip_distance > 0 AND trip_distance < 100 AND fare_amount > 0 AND fare_amount < 1000
        AND passenger_count > 0 AND passenger_count <= 6
        AND fare_amount / trip_distance < 49.995::DOUBLE AND minutes > 0 AND minutes < 180
)
SELECT fleet, borough AS pickup_borough, count(*) AS trip_count, avg(fare_amount) AS avg_fare,
    avg(trip_distance) AS avg_distance, avg(minutes) AS avg_duration,
    sum(fare_amount) AS total_revenue,
    count(*) / sum(count(*)) OVER (PARTITION BY borough) AS fleet_share
FROM counted LEFT JOIN zones ON locationid = pulocationid
GROUP BY fleet, borough
