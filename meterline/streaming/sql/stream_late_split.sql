WITH records AS (
    SELECT DISTINCT update_id, trip_id, received_at, tpep_dropoff_datetime::DATE AS service_date,
        coalesce(received_at >= service_date + INTERVAL 26 HOUR, true) AS is_late
    FROM trip_updates WHERE NOT is_void
)
SELECT service_date, count(*) FILTER (NOT is_late) AS on_time_records,
    count(*) FILTER (is_late) AS late_records,
    count(DISTINCT trip_id) FILTER (is_late) AS late_trips, max(received_at) AS last_received_at
FROM records GROUP BY service_date
