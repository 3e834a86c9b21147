WITH ends AS (
    SELECT *, 'from' AS direction, pulocationid AS airport_id, dropoff_borough AS other_borough
    FROM kept
    UNION ALL
    SELECT *, 'to', dolocationid, pickup_borough FROM kept
)
SELECT airport_id, direction, other_borough, zone AS airport_zone, count(*) AS trip_count,
    sum(passenger_count)::BIGINT AS passengers, avg(fare_amount) AS avg_fare,
    avg(trip_duration_minutes) AS avg_duration, count(*) FILTER (ratecodeid = 2) AS flat_fare_trips
FROM ends JOIN zones ON locationid = airport_id AND service_zone = 'Airport'
GROUP BY ALL
