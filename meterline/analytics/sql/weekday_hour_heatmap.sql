WITH grid AS (
    SELECT (i // 24 + 1)::INTEGER AS pickup_day_of_week, (i % 24)::INTEGER AS pickup_hour
    FROM range(168) hours(i)
)
SELECT pickup_day_of_week, pickup_hour, count(trip_id) AS trip_count, avg(fare_amount) AS avg_fare,
    sum(trip_distance) / (sum(trip_duration_minutes) / 60) AS speed_mph,
    sum(fare_amount) / sum(trip_duration_minutes) AS revenue_per_minute
FROM grid LEFT JOIN kept USING (pickup_day_of_week, pickup_hour) GROUP BY ALL
