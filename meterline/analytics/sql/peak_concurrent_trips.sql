WITH seconds AS (
    SELECT make_timestamp(s * 1000000) AS moment, count(*) AS under_way
    FROM (SELECT unnest(range(pickup_second, dropoff_second)) AS s FROM kept) GROUP BY s
)
SELECT moment::DATE AS service_date, max(under_way) AS peak_trips,
    first(moment ORDER BY under_way DESC, moment) AS peak_at,
    sum(under_way)::BIGINT AS busy_seconds
FROM seconds GROUP BY service_date
