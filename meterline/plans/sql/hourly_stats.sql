SELECT pickup_hour, count(*) AS trip_count, avg(fare_amount) AS avg_fare,
    avg(trip_distance) AS avg_distance
FROM kept GROUP BY pickup_hour
