SELECT count(*) AS trips_loaded, (SELECT count(*) FROM zones) AS zones_loaded,
    count(*) FILTER (is_valid) AS valid_trips, count(*) FILTER (is_kept) AS kept_trips
FROM checked
