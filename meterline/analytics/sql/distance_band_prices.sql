SELECT pickup_borough,
    list_max([b FOR b IN [0, 1, 2, 5, 10, 20] IF b <= trip_distance]) AS band_from,
    count(*) AS trip_count, avg(fare_amount) AS avg_fare, stddev_samp(fare_amount) AS stddev_fare,
    avg(fare_per_mile) AS avg_fare_per_mile, avg(fare_per_minute) AS avg_fare_per_minute
FROM kept GROUP BY pickup_borough, band_from
