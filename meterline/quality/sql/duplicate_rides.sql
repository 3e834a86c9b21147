SELECT min(trip_id) AS kept_trip_id, count(*) AS row_count, count(DISTINCT trip_id) AS id_count,
    row_count - id_count AS resent_rows, fare_amount
FROM trips
GROUP BY vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid,
    trip_distance, fare_amount
HAVING row_count > 1
