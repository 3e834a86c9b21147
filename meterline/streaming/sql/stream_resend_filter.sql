SELECT DISTINCT trip_id, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count,
    trip_distance, pulocationid, dolocationid, fare_amount, file_month
FROM trips
