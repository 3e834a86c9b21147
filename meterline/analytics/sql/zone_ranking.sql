WITH per_zone AS (
    SELECT locationid, borough, zone, count(trip_id) AS trip_count,
        coalesce(sum(fare_amount), 0) AS total_revenue
    FROM zones LEFT JOIN kept ON pulocationid = locationid GROUP BY ALL
), peaks AS (
    SELECT pulocationid, pickup_hour AS peak_hour FROM kept GROUP BY pulocationid, pickup_hour
    QUALIFY row_number() OVER (PARTITION BY pulocationid ORDER BY count(*) DESC, pickup_hour) = 1
)
SELECT per_zone.*,
    trip_count / nullif(sum(trip_count) OVER (PARTITION BY borough), 0) AS borough_share,
    rank() OVER (PARTITION BY borough ORDER BY trip_count DESC)::INTEGER AS borough_rank,
    peak_hour
FROM per_zone LEFT JOIN peaks ON pulocationid = locationid
