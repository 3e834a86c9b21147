WITH period AS (
    SELECT date_trunc('month', min(file_month))::TIMESTAMP AS opens,
        date_trunc('month', max(file_month))::TIMESTAMP + INTERVAL 1 MONTH AS closes
    FROM trips
),
records AS (
    SELECT DISTINCT trip_id, vendorid, date_trunc('second', tpep_pickup_datetime) AS moment
    FROM trips, period
    WHERE vendorid IS NOT NULL AND moment >= opens AND moment < closes
),
cuts AS (SELECT DISTINCT vendorid, unnest([opens, moment, closes]) AS cut FROM records, period),
spans AS (
    SELECT vendorid, cut AS gap_start, lead(cut) OVER (PARTITION BY vendorid ORDER BY cut) AS gap_end,
        date_diff('second', gap_start, gap_end) AS gap_seconds
    FROM cuts QUALIFY gap_seconds > 600
),
shares AS (
    SELECT vendorid, count(*) / (sum(count(*)) OVER () - count(*)) AS share FROM records GROUP BY 1
)
SELECT s.vendorid, gap_start, gap_end, gap_seconds, count(*) AS other_records,
    count(*) * any_value(share) AS expected_records, gap_end = any_value(closes) AS still_silent
FROM spans s
JOIN shares USING (vendorid)
JOIN records r ON r.moment > gap_start AND r.moment < gap_end, period
GROUP BY s.vendorid, gap_start, gap_end, gap_seconds HAVING count(*) >= 20
