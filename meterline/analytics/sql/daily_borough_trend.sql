WITH days AS (
    SELECT pickup_borough, pickup_date, count(*) AS trip_count, sum(fare_amount) AS revenue
    FROM kept GROUP BY ALL
)
SELECT d.pickup_borough, d.pickup_date, d.trip_count, d.revenue,
    sum(e.trip_count) FILTER (e.pickup_date > d.pickup_date - 7) / 7 AS avg_trips_7d,
    coalesce(max(e.trip_count) FILTER (e.pickup_date = d.pickup_date - 7), 0) AS week_ago_trips,
    d.trip_count / nullif(week_ago_trips, 0) AS week_ratio,
    sum(e.revenue) FILTER (e.pickup_date >= date_trunc('month', d.pickup_date))
        AS month_to_date_revenue
FROM days d
JOIN days e ON e.pickup_borough IS NOT DISTINCT FROM d.pickup_borough
    AND e.pickup_date <= d.pickup_date
GROUP BY d.pickup_borough, d.pickup_date, d.trip_count, d.revenue
