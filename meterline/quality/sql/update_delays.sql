WITH delays AS (
    SELECT DISTINCT update_id, vendorid, greatest(0,
        epoch(date_trunc('second', received_at)) - epoch(date_trunc('second', tpep_dropoff_datetime))
    ) / 3600 AS hours
    FROM trip_updates WHERE NOT is_void AND tpep_dropoff_datetime IS NOT NULL
),
bands AS (
    SELECT vendorid,
        list_max([h FOR h IN [0, 1, 2, 6, 12, 24, 48, 168, 336, 672] IF h <= hours]) AS from_hours,
        count(*) AS records
    FROM delays GROUP BY vendorid, from_hours
)
SELECT *, sum(records) OVER (PARTITION BY vendorid ORDER BY from_hours)
    / sum(records) OVER (PARTITION BY vendorid) AS share_so_far
FROM bands
