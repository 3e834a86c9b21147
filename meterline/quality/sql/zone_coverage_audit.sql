WITH mentions AS (
    SELECT 'pickup' AS trip_end, pulocationid AS id, file_month FROM trips
    UNION ALL SELECT 'dropoff', dolocationid, file_month FROM trips
    UNION ALL SELECT unnest(['pickup', 'dropoff']), locationid, NULL FROM zones
)
SELECT trip_end, id AS locationid,
    CASE WHEN id IS NULL THEN 'null_id'
        WHEN zones.locationid IS NULL THEN 'not_in_lookup'
        WHEN count(file_month) = 0 THEN 'unused'
        WHEN borough IN ('Unknown', 'N/A') THEN 'placeholder'
        ELSE 'ok' END AS status,
    count(file_month) AS trip_rows, min(file_month) AS first_month, max(file_month) AS last_month
FROM mentions LEFT JOIN zones ON zones.locationid = id
GROUP BY trip_end, id, zones.locationid, borough
