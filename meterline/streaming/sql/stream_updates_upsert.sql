WITH latest AS (
    SELECT trip_id, max(update_id) AS last_update_id, count(DISTINCT update_id) AS update_count,
        last(is_void ORDER BY update_id) AS is_void, last(fare_amount ORDER BY update_id) AS fare
    FROM trip_updates GROUP BY trip_id
)
SELECT latest.trip_id, last_update_id, update_count,
    CASE WHEN known.trip_id IS NULL THEN if(is_void, 'ignored', 'added')
        ELSE if(is_void, 'removed', 'replaced') END AS outcome,
    known.fare_amount AS old_fare, CASE WHEN NOT is_void THEN fare END AS new_fare
FROM latest
LEFT JOIN (SELECT DISTINCT trip_id, fare_amount FROM trips) known ON known.trip_id = latest.trip_id
