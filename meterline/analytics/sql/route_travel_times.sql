SELECT pulocationid, dolocationid, count(*) AS trip_count,
    quantile_cont(trip_duration_minutes, 0.5) AS median_minutes,
    quantile_cont(trip_duration_minutes, 0.9) AS p90_minutes,
    quantile_cont(fare_amount, 0.5) AS median_fare
FROM kept WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL GROUP BY ALL
