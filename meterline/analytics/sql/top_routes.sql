SELECT pickup_borough, is_weekend,
    row_number() OVER (PARTITION BY pickup_borough, is_weekend
        ORDER BY count(*) DESC, pulocationid, dolocationid)::INTEGER AS place,
    pulocationid, dolocationid, pickup_zone, dropoff_zone,
    count(*) AS trip_count, sum(fare_amount) AS total_revenue
FROM kept
WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
GROUP BY pickup_borough, is_weekend, pulocationid, dolocationid, pickup_zone, dropoff_zone
QUALIFY place <= 10
