SELECT row_number() OVER (ORDER BY count(*) DESC, pickup_borough NULLS LAST)::INTEGER AS place,
    pickup_borough, count(*) AS total_trips, sum(fare_amount) AS total_revenue
FROM kept GROUP BY pickup_borough QUALIFY place <= 3
