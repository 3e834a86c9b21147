WITH cells AS (
    SELECT file_month, column_name, CASE WHEN isfinite(raw) THEN raw + 0.0 END AS value
    FROM (SELECT * REPLACE (passenger_count::DOUBLE AS passenger_count) FROM trips)
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (
        passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
        improvement_surcharge, total_amount, congestion_surcharge, airport_fee))
)
SELECT file_month, column_name, count(*) AS row_count, count(*) - count(value) AS missing_count,
    count(*) FILTER (value = 0) AS zero_count, count(*) FILTER (value < 0) AS negative_count,
    count(DISTINCT value) AS distinct_count,
    min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
FROM cells GROUP BY file_month, column_name
