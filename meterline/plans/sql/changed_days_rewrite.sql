WITH versions AS (
    SELECT unnest(['old', 'new']) AS state, * FROM (FROM trip_updates UNION ALL BY NAME FROM trips)
), winners AS (
    SELECT *,
        epoch(date_trunc('second', tpep_dropoff_datetime) - date_trunc('second', tpep_pickup_datetime))
            / 60 AS minutes
    FROM versions
    WHERE state = 'new' OR received_at IS NULL OR received_at < TIMESTAMP '2024-03-25'
    QUALIFY row_number() OVER (PARTITION BY state, trip_id ORDER BY update_id DESC NULLS LAST) = 1
), stored AS (
    SELECT * EXCLUDE (update_id, received_at, is_void), tpep_pickup_datetime::DATE AS pickup_date
    FROM winners
    WHERE is_void IS NOT true
        AND trip_distance > 0 AND trip_distance < 100 AND fare_amount > 0 AND fare_amount < 1000
        AND passenger_count > 0 AND passenger_count <= 6
        AND fare_amount / trip_distance < 49.995::DOUBLE AND minutes > 0 AND minutes < 180
), records AS (
    SELECT * EXCLUDE (state), bool_or(state = 'old') AS in_old, bool_or(state = 'new') AS in_new
    FROM stored GROUP BY ALL
), per_trip AS (
    SELECT pickup_date, bool_or(in_old) AS in_old, bool_or(in_new) AS in_new, count(*) AS forms
    FROM records GROUP BY pickup_date, trip_id
)
SELECT pickup_date,
    count(*) FILTER (in_old) AS trips_before, count(*) FILTER (in_new) AS trips_after,
    count(*) FILTER (NOT in_old) AS added, count(*) FILTER (NOT in_new) AS removed,
    count(*) FILTER (forms = 2) AS changed
FROM per_trip GROUP BY pickup_date HAVING added + removed + changed > 0
