WITH rejected AS (
    SELECT trip_id, file_month,
        concat_ws(',',
            CASE WHEN NOT distance_ok THEN 'distance' END,
            CASE WHEN NOT fare_ok THEN 'fare' END,
            CASE WHEN NOT passengers_ok THEN 'passengers' END,
            CASE WHEN NOT duration_ok THEN 'duration' END,
            CASE WHEN NOT fare_per_mile_ok THEN 'fare_per_mile' END) AS reasons
    FROM checked WHERE NOT is_kept
)
SELECT trip_id, file_month, split_part(reasons, ',', 1) AS first_reason, reasons FROM rejected
