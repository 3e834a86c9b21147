WITH
-- Every trip with its times in whole seconds and the outcome of each cleaning rule.
checked AS (
    SELECT *,
        epoch(date_trunc('second', tpep_pickup_datetime))::BIGINT AS pickup_second,
        epoch(date_trunc('second', tpep_dropoff_datetime))::BIGINT AS dropoff_second,
        (dropoff_second - pickup_second) / 60 AS trip_duration_minutes,
        coalesce(trip_distance > 0 AND trip_distance < 100, false) AS distance_ok,
        coalesce(fare_amount > 0 AND fare_amount < 1000, false) AS fare_ok,
        coalesce(passenger_count > 0 AND passenger_count <= 6, false) AS passengers_ok,
        coalesce(trip_duration_minutes > 0 AND trip_duration_minutes < 180, false) AS duration_ok,
        coalesce(fare_amount / nullif(trip_distance, 0) < 49.995::DOUBLE, false) AS fare_per_mile_ok,
        distance_ok AND fare_ok AND passengers_ok AS is_valid,
        is_valid AND duration_ok AND fare_per_mile_ok AS is_kept
    FROM trips
),
-- The same with all measures and both zones. Ratios are rounded by way of their decimal text.
measured AS (
    SELECT checked.*,
        fare_amount / nullif(trip_distance, 0) AS raw_per_mile,
        fare_amount / nullif(trip_duration_minutes, 0) AS raw_per_minute,
        coalesce(round(try_cast(raw_per_mile::VARCHAR AS DECIMAL(38, 20)), 2)::DOUBLE, raw_per_mile)
            AS fare_per_mile,
        round(try_cast(raw_per_minute::VARCHAR AS DECIMAL(38, 20)), 2)::DOUBLE AS fare_per_minute,
        tpep_pickup_datetime::DATE AS pickup_date,
        hour(tpep_pickup_datetime)::INTEGER AS pickup_hour,
        (dayofweek(tpep_pickup_datetime) + 1)::INTEGER AS pickup_day_of_week,
        CASE WHEN pickup_day_of_week IN (1, 7) THEN 1 ELSE 0 END AS is_weekend,
        origin.locationid AS pickup_zone_id,
        origin.borough AS pickup_borough,
        origin.zone AS pickup_zone,
        target.locationid AS dropoff_zone_id,
        target.borough AS dropoff_borough,
        target.zone AS dropoff_zone
    FROM checked
    LEFT JOIN zones origin ON origin.locationid = pulocationid
    LEFT JOIN zones target ON target.locationid = dolocationid
),
kept AS (SELECT * FROM measured WHERE is_kept),
kept_once AS (SELECT DISTINCT ON (trip_id) * FROM kept)
