SELECT trip_id, trip_distance, fare_amount, trip_duration_minutes, fare_per_mile, fare_per_minute,
    pickup_hour, pickup_day_of_week, is_weekend
FROM measured WHERE is_valid
