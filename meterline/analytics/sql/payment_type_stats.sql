SELECT pickup_borough,
    CASE payment_type WHEN 0 THEN 'app' WHEN 1 THEN 'card' WHEN 2 THEN 'cash'
        WHEN 3 THEN 'no_charge' WHEN 4 THEN 'dispute' ELSE 'other' END AS payment_name,
    count(*) AS trip_count,
    count(*) / sum(count(*)) OVER (PARTITION BY pickup_borough) AS borough_share,
    sum(fare_amount) AS total_fare,
    count(*) FILTER (isfinite(tip_amount) AND tip_amount > 0) AS tipped_trips,
    coalesce(sum(tip_amount) FILTER (isfinite(tip_amount) AND tip_amount > 0), 0) AS total_tip,
    total_tip / total_fare AS tip_rate
FROM kept GROUP BY pickup_borough, payment_name
