WITH scaled AS (
    SELECT rule_name, usual, unnest([0.5, 0.75, 1, 1.5, 2]::DOUBLE[]) AS factor
    FROM (VALUES ('distance', 100), ('fare', 1000), ('passengers', 6), ('duration', 180),
        ('fare_per_mile', 50)) bounds(rule_name, usual)
),
variants AS (
    SELECT rule_name, factor,
        if(rule_name = 'passengers', floor(usual * factor), usual * factor) AS bound
    FROM scaled
)
SELECT rule_name, factor, bound, count(trip_id) AS kept_trips,
    coalesce(sum(fare_amount), 0) AS revenue
FROM variants
LEFT JOIN measured
    ON trip_distance > 0 AND trip_distance < if(rule_name = 'distance', bound, 100)
    AND fare_amount > 0 AND fare_amount < if(rule_name = 'fare', bound, 1000)
    AND passenger_count > 0 AND passenger_count <= if(rule_name = 'passengers', bound, 6)
    AND trip_duration_minutes > 0 AND trip_duration_minutes < if(rule_name = 'duration', bound, 180)
    AND fare_per_mile < if(rule_name = 'fare_per_mile', bound, 50)
GROUP BY rule_name, factor, bound
