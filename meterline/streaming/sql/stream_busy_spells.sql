WITH marked AS (
    SELECT pulocationid, pickup_second, fare_amount,
        pickup_second - lag(pickup_second) OVER (PARTITION BY pulocationid ORDER BY pickup_second)
            > 600 AS after_a_break
    FROM kept WHERE pulocationid IS NOT NULL
), numbered AS (
    SELECT *,
        count(*) FILTER (after_a_break) OVER (PARTITION BY pulocationid ORDER BY pickup_second) AS spell
    FROM marked
)
SELECT pulocationid, make_timestamp(min(pickup_second) * 1000000) AS first_pickup,
    make_timestamp(max(pickup_second) * 1000000) AS last_pickup,
    count(*) AS trip_count, sum(fare_amount) AS total_fare
FROM numbered GROUP BY pulocationid, spell
