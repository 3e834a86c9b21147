SELECT grouping(pickup_borough, pickup_hour, is_weekend)::INTEGER AS rolled_up,
    pickup_borough, pickup_hour, is_weekend, count(*) AS trip_count,
    sum(fare_amount) AS total_revenue, min(fare_amount) AS min_fare, max(fare_amount) AS max_fare,
    avg(fare_amount) AS avg_fare, avg(trip_distance) AS avg_distance,
    avg(trip_duration_minutes) AS avg_duration
FROM kept GROUP BY CUBE (pickup_borough, pickup_hour, is_weekend) HAVING count(*) > 0
