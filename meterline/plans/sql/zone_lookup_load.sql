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
)
SELECT line_no, locationid, borough, zone, service_zone,
    CASE WHEN NOT good THEN 'malformed'
        WHEN count(*) OVER (PARTITION BY locationid) > 1 THEN 'repeated_id'
        ELSE 'ok' END AS status
FROM typed
