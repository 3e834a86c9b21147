WITH fares AS (
    SELECT trip_id, pulocationid, dolocationid,
        (round(fare_amount::VARCHAR::DECIMAL(30, 20), 2) * 100)::BIGINT AS fare_cents
    FROM kept_once
), quartiles AS (
    SELECT pulocationid, dolocationid,
        list(fare_cents ORDER BY fare_cents)[ceil(count(*) / 4)::BIGINT] AS q1_cents,
        list(fare_cents ORDER BY fare_cents)[ceil(3 * count(*) / 4)::BIGINT] AS q3_cents
    FROM fares GROUP BY pulocationid, dolocationid HAVING count(*) >= 5
)
SELECT fares.*, q1_cents, q3_cents,
    CASE WHEN fare_cents > q3_cents + 3 * (q3_cents - q1_cents) THEN 'high'
        WHEN fare_cents < q1_cents - 3 * (q3_cents - q1_cents) THEN 'low' END AS side
FROM fares JOIN quartiles USING (pulocationid, dolocationid)
WHERE side IS NOT NULL
