WITH originals AS (SELECT DISTINCT ON (trip_id) * FROM trips),
newest AS (SELECT DISTINCT ON (trip_id) * FROM trip_updates ORDER BY update_id DESC),
old_values AS (
    FROM (SELECT trip_id, vendorid AS vendor, COLUMNS(* EXCLUDE (trip_id))::VARCHAR FROM originals)
    UNPIVOT INCLUDE NULLS (old_text FOR column_name IN (COLUMNS(* EXCLUDE (trip_id, vendor))))
),
new_values AS (
    FROM (SELECT trip_id, COLUMNS(* EXCLUDE (trip_id))::VARCHAR FROM newest WHERE NOT is_void)
    UNPIVOT INCLUDE NULLS (new_text FOR column_name IN (COLUMNS(* EXCLUDE (trip_id))))
)
SELECT vendor AS vendorid, column_name, count(*) AS corrected_trips,
    count(*) FILTER (old_text <> new_text AND list_sort([old_text, new_text]) <> ['-0.0', '0.0'])
        AS altered,
    count(*) FILTER (old_text IS NULL AND new_text IS NOT NULL) AS filled_in,
    count(*) FILTER (old_text IS NOT NULL AND new_text IS NULL) AS blanked
FROM old_values JOIN new_values USING (trip_id, column_name)
GROUP BY vendor, column_name
