SELECT pickup_borough, count(*) AS total_trips, avg(trip_distance) AS avg_trip_distance,
    avg(fare_amount) AS avg_fare, avg(trip_duration_minutes) AS avg_duration,
    sum(fare_amount) AS total_revenue, max(fare_amount) AS max_fare, min(fare_amount) AS min_fare
FROM kept GROUP BY pickup_borough
