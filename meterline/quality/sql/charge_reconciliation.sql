WITH amounts AS (
    SELECT vendorid, file_month, total_amount,
        [total_amount, -fare_amount, -extra, -mta_tax, -tip_amount, -tolls_amount,
            -improvement_surcharge, -congestion_surcharge, -airport_fee] AS signed
    FROM trips
), gaps AS (
    SELECT vendorid, file_month,
        CASE WHEN total_amount IS NOT NULL AND list_max([abs(a) FOR a IN signed]) <= 1e9 THEN
            list_sum([round(try_cast(a::VARCHAR AS DECIMAL(30, 20)), 2) FOR a IN signed]) * 100
        END::BIGINT AS gap
    FROM amounts
)
SELECT vendorid, file_month, count(*) AS row_count, count(*) - count(gap) AS unchecked_rows,
    count(*) FILTER (gap > 0) AS over_rows, count(*) FILTER (gap < 0) AS under_rows,
    coalesce(sum(gap), 0)::BIGINT AS net_gap_cents, coalesce(max(abs(gap)), 0) AS max_gap_cents
FROM gaps GROUP BY vendorid, file_month
