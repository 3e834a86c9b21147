WITH lines AS (
    SELECT line_no, regexp_replace(line_text, '\r$', '') || ',' AS line
    FROM zone_csv_lines WHERE line_no <> 1
), split AS (
    SELECT line_no,
        [nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
            FOR f IN regexp_extract_all(line, '("(?:[^"]|"")*"|[^,"]*),', 1)] AS fields,
        regexp_full_match(line, '(("(?:[^"]|"")*"|[^,"]*),){4}')
            AND coalesce(regexp_full_match(fields[1], '[0-9]{1,18}'), false) AS good
    FROM lines WHERE line <> ','
), typed AS (
    SELECT line_no, good,
        CASE WHEN good THEN try_cast(fields[1] AS BIGINT) END AS locationid,
        CASE WHEN good THEN fields[2] END AS borough,
        CASE WHEN good THEN fields[3] END AS zone,
        CASE WHEN good THEN fields[4] END AS service_zone
    FROM split
), usable AS (
    SELECT * FROM typed WHERE good QUALIFY count(*) OVER (PARTITION BY locationid) = 1
), upserted AS (
    SELECT u.locationid, u.borough, u.zone, u.service_zone,
        CASE WHEN z.locationid IS NULL THEN 'added'
            WHEN u.borough IS DISTINCT FROM z.borough OR u.zone IS DISTINCT FROM z.zone
                OR u.service_zone IS DISTINCT FROM z.service_zone THEN 'updated'
            ELSE 'same' END AS change_kind,
        z.borough AS old_borough
    FROM usable u LEFT JOIN zones z ON z.locationid = u.locationid
    UNION ALL
    SELECT locationid, borough, zone, service_zone, 'not_listed', borough
    FROM zones ANTI JOIN usable USING (locationid)
)
SELECT *, (SELECT count(*) FROM trips WHERE pulocationid = locationid) AS pickup_rows
FROM upserted
