SELECT trip_id, vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count,
    trip_distance, ratecodeid, store_and_fwd_flag, pulocationid, dolocationid, payment_type,
    fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
    congestion_surcharge, airport_fee, file_month,
    trip_duration_minutes, fare_per_mile, fare_per_minute,
    pickup_hour, pickup_day_of_week, is_weekend,
    pickup_zone_id, pickup_borough, pickup_zone, dropoff_zone_id, dropoff_borough, dropoff_zone
FROM kept
