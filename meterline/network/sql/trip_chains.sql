WITH RECURSIVE first_pickups AS (
    SELECT pulocationid, pickup_second, min(trip_id) AS trip_id FROM kept_once GROUP BY ALL
), links AS (
    SELECT d.trip_id, p.trip_id AS next_trip_id
    FROM kept_once d
    ASOF JOIN first_pickups p
        ON p.pulocationid = d.dolocationid AND d.dropoff_second < p.pickup_second
    WHERE p.pickup_second - d.dropoff_second <= 1800
    QUALIFY row_number() OVER (PARTITION BY p.trip_id ORDER BY d.dropoff_second DESC, d.trip_id) = 1
), walked AS (
    SELECT trip_id, trip_id AS chain_id, 1::BIGINT AS chain_position
    FROM kept_once WHERE trip_id NOT IN (SELECT next_trip_id FROM links)
    UNION ALL
    SELECT next_trip_id, chain_id, chain_position + 1 FROM walked JOIN links USING (trip_id)
)
SELECT trip_id, next_trip_id, chain_id, chain_position,
    count(*) OVER (PARTITION BY chain_id) AS chain_length
FROM walked LEFT JOIN links USING (trip_id)
