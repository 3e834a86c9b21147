WITH lines AS (
    SELECT line_id, regexp_replace(line_text, '\r$', '') || ',' AS line
    FROM archive_csv_lines WHERE NOT starts_with(line_text, 'tpep_pickup_datetime')
), split AS (
    SELECT line_id, regexp_full_match(line, '(("(?:[^"]|"")*"|[^,"]*),){8}') AS well_formed,
        [nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
            FOR f IN regexp_extract_all(line, '("(?:[^"]|"")*"|[^,"]*),', 1)] AS fields
    FROM lines WHERE line <> ','
), judged AS (
    SELECT line_id,
        CASE WHEN NOT well_formed THEN 'bad_shape'
            WHEN list_contains(
                [f IS NULL OR coalesce(strftime(try_cast(f AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = f
                    AND length(f) = 19 AND f NOT LIKE '0000%', false) FOR f IN fields[1:2]]
                || [regexp_full_match(fields[i], '-?[0-9]{1,18}') FOR i IN [3, 5, 6]]
                || [regexp_full_match(fields[i], '-?[0-9]{1,18}(\.[0-9]+)?') FOR i IN [4, 7]],
                false) THEN 'bad_value'
            ELSE 'ok' END AS status,
        CASE WHEN status = 'ok' THEN fields END AS good
    FROM split
)
SELECT line_id, status,
    good[1]::TIMESTAMP AS tpep_pickup_datetime, good[2]::TIMESTAMP AS tpep_dropoff_datetime,
    good[3]::BIGINT AS passenger_count, good[4]::DOUBLE AS trip_distance,
    good[5]::BIGINT AS pulocationid, good[6]::BIGINT AS dolocationid,
    good[7]::DOUBLE AS fare_amount, good[8] AS remark
FROM judged
