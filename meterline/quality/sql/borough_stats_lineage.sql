SELECT pickup_borough, file_month, vendorid, count(*) AS rows_read,
    count(*) FILTER (is_kept) AS trips_kept,
    coalesce(sum(fare_amount) FILTER (is_kept), 0) AS revenue,
    revenue / nullif(sum(revenue) OVER (PARTITION BY pickup_borough), 0) AS revenue_share,
    min(tpep_pickup_datetime) FILTER (is_kept) AS first_pickup,
    max(tpep_pickup_datetime) FILTER (is_kept) AS last_pickup
FROM measured GROUP BY pickup_borough, file_month, vendorid
