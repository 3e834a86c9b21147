SELECT trip_id, trip_duration_minutes, fare_per_mile, fare_per_minute,
    pickup_hour, pickup_day_of_week, is_weekend,
    pickup_zone_id, pickup_borough, pickup_zone, dropoff_zone_id, dropoff_borough, dropoff_zone
FROM kept
