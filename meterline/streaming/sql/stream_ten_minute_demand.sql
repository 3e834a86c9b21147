SELECT time_bucket(INTERVAL 10 MINUTE, tpep_pickup_datetime) AS window_start, pulocationid,
    count(*) AS trip_count, sum(passenger_count)::BIGINT AS passengers,
    sum(fare_amount) AS total_fare
FROM kept GROUP BY ALL
