WITH routes AS (
    SELECT pulocationid, dolocationid, count(*) AS donors,
        quantile_disc(passenger_count, 0.5) AS passengers, quantile_disc(trip_distance, 0.5) AS miles
    FROM kept_once GROUP BY ALL
),
overall AS (
    SELECT count(*) AS donors,
        quantile_disc(passenger_count, 0.5) AS passengers, quantile_disc(trip_distance, 0.5) AS miles
    FROM kept_once
),
filled AS (
    SELECT DISTINCT trip_id, fare_amount, fare_ok, duration_ok,
        coalesce(passenger_count = 0, true) AS no_passengers,
        coalesce(trip_distance = 0 OR isnan(trip_distance), true) AS no_miles,
        if(no_passengers, coalesce(r.passengers, o.passengers), passenger_count) AS new_passengers,
        if(no_miles, coalesce(r.miles, o.miles), trip_distance) AS new_miles,
        if(r.donors IS NULL, 'all', 'route') AS fill_source,
        coalesce(r.donors, o.donors) AS donor_count
    FROM checked LEFT JOIN routes r USING (pulocationid, dolocationid), overall o
    WHERE no_passengers OR no_miles
)
SELECT trip_id, new_passengers AS passenger_count, new_miles AS trip_distance,
    if(no_passengers, if(no_miles, 'both', 'passengers'), 'distance') AS missing_values,
    fill_source, donor_count,
    coalesce(fare_ok AND duration_ok AND new_passengers BETWEEN 1 AND 6 AND new_miles > 0
        AND new_miles < 100 AND fare_amount / new_miles < 49.995::DOUBLE, false) AS recovered
FROM filled
