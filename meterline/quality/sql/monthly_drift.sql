WITH observations AS (
    SELECT file_month AS month, unnest(['fare', 'distance', 'duration']) AS measure,
        unnest([fare_amount, trip_distance, trip_duration_minutes]) AS value
    FROM kept
), pairs AS (
    SELECT file_month, lag(file_month) OVER (ORDER BY file_month) AS previous_month
    FROM (SELECT DISTINCT file_month FROM kept) QUALIFY previous_month IS NOT NULL
), compared AS (
    SELECT *, month = file_month AS is_now,
        count(*) FILTER (is_now) OVER so_far / count(*) FILTER (is_now) OVER whole
            - count(*) FILTER (NOT is_now) OVER so_far / count(*) FILTER (NOT is_now) OVER whole AS gap
    FROM observations JOIN pairs ON month IN (file_month, previous_month)
    WINDOW whole AS (PARTITION BY file_month, measure), so_far AS (whole ORDER BY value)
)
SELECT file_month, measure, previous_month, count(*) FILTER (is_now) AS trip_count,
    avg(value) FILTER (is_now) AS mean_value, avg(value) FILTER (NOT is_now) AS previous_mean,
    max(abs(gap)) AS ks_distance
FROM compared GROUP BY ALL
