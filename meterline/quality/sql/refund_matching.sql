WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid,
            dolocationid, fare_amount
        ORDER BY trip_id) AS nth
    FROM (SELECT DISTINCT ON (trip_id) * FROM checked WHERE isfinite(fare_amount))
)
SELECT r.trip_id AS refund_trip_id, -r.fare_amount AS refund_amount,
    c.trip_id AS charge_trip_id, c.is_kept AS charge_is_kept
FROM ranked r
LEFT JOIN ranked c ON c.fare_amount = -r.fare_amount AND c.nth = r.nth AND c.vendorid = r.vendorid
    AND c.tpep_pickup_datetime = r.tpep_pickup_datetime
    AND c.tpep_dropoff_datetime = r.tpep_dropoff_datetime
    AND c.pulocationid = r.pulocationid AND c.dolocationid = r.dolocationid
WHERE r.fare_amount < 0
