WITH versions AS (
    SELECT DISTINCT *, false AS is_void FROM trips
    UNION ALL BY NAME
    SELECT DISTINCT * FROM trip_updates u
    WHERE NOT EXISTS (
        FROM trip_updates higher
        WHERE higher.trip_id = u.trip_id AND higher.update_id > u.update_id
            AND higher.received_at <= u.received_at)
)
SELECT trip_id, row_number() OVER in_time AS version_no, update_id, received_at AS valid_from,
    lead(received_at) OVER in_time AS valid_to, is_void,
    if(is_void, NULL, tpep_pickup_datetime) AS tpep_pickup_datetime,
    if(is_void, NULL, tpep_dropoff_datetime) AS tpep_dropoff_datetime,
    if(is_void, NULL, passenger_count) AS passenger_count,
    if(is_void, NULL, trip_distance) AS trip_distance,
    if(is_void, NULL, pulocationid) AS pulocationid,
    if(is_void, NULL, dolocationid) AS dolocationid,
    if(is_void, NULL, fare_amount) AS fare_amount
FROM versions
WINDOW in_time AS (PARTITION BY trip_id ORDER BY received_at NULLS FIRST)
