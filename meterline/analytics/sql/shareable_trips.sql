WITH partners AS (
    SELECT a.trip_id, a.pulocationid, count(b.trip_id) AS partners
    FROM kept_once a
    LEFT JOIN kept_once b ON b.pulocationid = a.pulocationid AND b.dolocationid = a.dolocationid
        AND b.trip_id <> a.trip_id AND abs(b.pickup_second - a.pickup_second) <= 600
        AND a.passenger_count + b.passenger_count <= 6
    WHERE a.pulocationid IS NOT NULL GROUP BY ALL
)
SELECT pulocationid, count(*) AS trip_count, count(*) FILTER (partners > 0) AS shareable_count,
    (sum(partners) // 2)::BIGINT AS pair_count, shareable_count / trip_count AS shareable_share
FROM partners GROUP BY pulocationid
