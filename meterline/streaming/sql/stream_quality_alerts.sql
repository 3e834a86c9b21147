SELECT vendorid, pickup_date, count(*) AS row_count, count(*) FILTER (NOT is_kept) AS rejected_rows,
    rejected_rows / row_count AS reject_rate,
    row_count >= 5 AND 2 * rejected_rows > row_count AS alert
FROM measured GROUP BY vendorid, pickup_date
