WITH versions AS (
    SELECT unnest(['old', 'new']) AS state, * FROM (FROM trip_updates UNION ALL BY NAME FROM trips)
), winners AS (
    SELECT *,
        epoch(date_trunc('second', tpep_dropoff_datetime) - date_trunc('second', tpep_pickup_datetime))
            / 60 AS minutes
    FROM versions
    WHERE state = 'new' OR update_id IS NULL
    QUALIFY row_number() OVER (PARTITION BY state, trip_id ORDER BY update_id DESC NULLS LAST) = 1
), stats AS (
    SELECT state, borough AS pickup_borough, count(*) AS total_trips,
        avg(trip_distance) AS avg_trip_distance, avg(fare_amount) AS avg_fare,
        avg(minutes) AS avg_duration, sum(fare_amount) AS total_revenue,
        max(fare_amount) AS max_fare, min(fare_amount) AS min_fare
    FROM winners LEFT JOIN zones ON locationid = pulocationid
    WHERE is_void IS NOT true
        AND trip_distance > 0 AND trip_distance < 100 AND fare_amount > 0 AND fare_amount < 1000
        AND passenger_count > 0 AND passenger_count <= 6
        AND fare_amount / trip_distance < 49.995::DOUBLE AND minutes > 0 AND minutes < 180
    GROUP BY state, borough
)
SELECT n.* EXCLUDE (state), n.total_trips - coalesce(o.total_trips, 0) AS trips_change
FROM stats n
LEFT JOIN stats o ON o.state = 'old' AND o.pickup_borough IS NOT DISTINCT FROM n.pickup_borough
WHERE n.state = 'new'
