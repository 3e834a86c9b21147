WITH winners AS (
    SELECT DISTINCT ON (trip_id) * FROM trip_updates ORDER BY trip_id, update_id DESC
)
SELECT DISTINCT *, NULL::BIGINT AS last_update_id FROM trips ANTI JOIN winners USING (trip_id)
UNION ALL
SELECT * EXCLUDE (update_id, received_at, is_void), update_id FROM winners WHERE NOT is_void
