WITH runs AS (
    SELECT execution_date, lag(execution_date) OVER (ORDER BY execution_date) AS previous_date
    FROM (SELECT DISTINCT last_day(file_month) AS execution_date FROM trips)
),
grouped AS (
    SELECT runs.*, fare_amount, trip_distance,
        unnest(['borough_stats', 'hourly_stats', 'weekend_stats']) AS table_name,
        unnest([pickup_borough, pickup_hour::VARCHAR, is_weekend::VARCHAR]) AS group_value
    FROM runs JOIN kept ON file_month <= execution_date
),
figures AS (
    SELECT execution_date, previous_date, table_name, group_value, count(*) AS trip_count,
        avg(fare_amount) AS avg_fare, avg(trip_distance) AS avg_distance
    FROM grouped GROUP BY ALL
)
SELECT f.* EXCLUDE (previous_date), f.trip_count - coalesce(p.trip_count, 0) AS trips_change,
    p.avg_fare AS previous_avg_fare
FROM figures f
LEFT JOIN figures p ON p.execution_date = f.previous_date AND p.table_name = f.table_name
    AND p.group_value IS NOT DISTINCT FROM f.group_value
