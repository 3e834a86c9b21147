WITH repeats AS (
    SELECT *,
        CASE
            WHEN row_number() OVER (PARTITION BY trip_id) > 1 THEN 'resent'
            WHEN trip_id > min(trip_id) OVER (
                PARTITION BY vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid,
                    dolocationid, trip_distance, fare_amount) THEN 'reentered'
        END AS repeat
    FROM kept
),
numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY repeat, vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid,
            dolocationid, fare_amount) AS turn
    FROM repeats
),
judged AS (
    SELECT pickup_borough, fare_amount,
        coalesce(repeat, if(turn <= (
            SELECT count(DISTINCT r.trip_id) FROM trips r
            WHERE r.fare_amount = -c.fare_amount AND r.vendorid = c.vendorid
                AND r.tpep_pickup_datetime = c.tpep_pickup_datetime
                AND r.tpep_dropoff_datetime = c.tpep_dropoff_datetime
                AND r.pulocationid = c.pulocationid AND r.dolocationid = c.dolocationid
        ), 'refunded', 'earned')) AS fate
    FROM numbered c
)
SELECT pickup_borough, sum(fare_amount) AS published_revenue,
    sum(if(fate = 'resent', fare_amount, 0)) AS resent_revenue,
    sum(if(fate = 'reentered', fare_amount, 0)) AS reentered_revenue,
    sum(if(fate = 'refunded', fare_amount, 0)) AS refunded_revenue,
    sum(if(fate = 'earned', fare_amount, 0)) AS net_revenue,
    count(*) FILTER (fate = 'earned') AS net_trips
FROM judged GROUP BY pickup_borough
