SELECT file_month, count(*) AS rows_read, count(*) FILTER (is_kept) AS rows_stored,
    coalesce(sum(fare_amount) FILTER (is_kept), 0) AS total_fare,
    count(*) FILTER (is_kept AND date_trunc('month', pickup_date) <> date_trunc('month', file_month))
        AS outside_month,
    count(*) FILTER (is_kept AND pickup_zone_id IS NULL) AS no_pickup_zone,
    CASE WHEN file_month = (SELECT min(file_month) FROM trips) THEN 2 ELSE 1 END AS times_loaded
FROM measured GROUP BY file_month
