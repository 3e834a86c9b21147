WITH outcomes AS (
    SELECT vendorid,
        list_sum([distance_ok, fare_ok, passengers_ok, duration_ok, fare_per_mile_ok]::INTEGER[])
            AS rules_passed,
        unnest(['distance', 'fare', 'passengers', 'duration', 'fare_per_mile']) AS rule_name,
        unnest([distance_ok, fare_ok, passengers_ok, duration_ok, fare_per_mile_ok]) AS passed,
        unnest([trip_distance IS NULL, fare_amount IS NULL, passenger_count IS NULL,
            trip_duration_minutes IS NULL, trip_distance IS NULL OR fare_amount IS NULL]) AS has_null
    FROM checked
)
SELECT vendorid, rule_name, count(*) AS rows_checked, count(*) FILTER (NOT passed) AS rows_failed,
    count(*) FILTER (has_null) AS rows_null,
    count(*) FILTER (NOT passed AND rules_passed = 4) AS sole_failures,
    rows_failed / rows_checked AS failure_rate
FROM outcomes GROUP BY vendorid, rule_name
