WITH ends AS (
    SELECT pulocationid AS locationid, date_trunc('hour', tpep_pickup_datetime) AS hour_start,
        -1 AS inflow
    FROM kept
    UNION ALL
    SELECT dolocationid, date_trunc('hour', tpep_dropoff_datetime), 1 FROM kept
)
SELECT locationid, hour_start,
    count(*) FILTER (inflow < 0) AS pickups, count(*) FILTER (inflow > 0) AS dropoffs,
    sum(inflow)::BIGINT AS net_inflow,
    sum(sum(inflow)) OVER (PARTITION BY locationid, hour_start::DATE ORDER BY hour_start)::BIGINT
        AS day_balance
FROM ends WHERE locationid IS NOT NULL GROUP BY locationid, hour_start
