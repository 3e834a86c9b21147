SELECT is_weekend, count(*) AS trip_count, avg(fare_amount) AS avg_fare,
    avg(trip_distance) AS avg_distance, avg(trip_duration_minutes) AS avg_duration
FROM kept GROUP BY is_weekend
