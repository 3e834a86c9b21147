SELECT vendorid, file_month, count(*) AS row_count,
    count(*) FILTER (trip_duration_minutes IS NULL) AS missing_time,
    count(*) FILTER (trip_duration_minutes = 0) AS stood_still,
    count(*) FILTER (trip_duration_minutes < 0) AS ran_backwards,
    count(*) FILTER (months_late = 1) AS filed_late,
    count(*) FILTER (months_late > 1) AS clock_behind,
    count(*) FILTER (months_late < 0) AS clock_ahead
FROM (SELECT *, date_diff('month', pickup_date, file_month) AS months_late FROM measured)
GROUP BY vendorid, file_month
