WITH grouped AS (
    SELECT *, unnest(['borough', 'hour', 'weekend']) AS dimension,
        unnest([pickup_borough, pickup_hour::VARCHAR, is_weekend::VARCHAR]) AS group_value
    FROM kept
)
SELECT dimension, group_value, count(*) AS trip_count, avg(fare_amount) AS avg_fare,
    avg(trip_distance) AS avg_distance, avg(trip_duration_minutes) AS avg_duration,
    sum(fare_amount) AS total_revenue, max(fare_amount) AS max_fare, min(fare_amount) AS min_fare
FROM grouped GROUP BY dimension, group_value
