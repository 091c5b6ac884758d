WITH loaded AS (
    SELECT v.* EXCLUDE (is_inferred), load_no AS inserted_load,
           lead(load_no) OVER (PARTITION BY booking_key ORDER BY version_no, landed_at) AS closed_load
    FROM fct_booking_version v
    JOIN load_periods ON landed_at >= load_start AND landed_at < load_end
    WHERE NOT is_inferred
)
SELECT * REPLACE (IF(closed_load < inserted_load, inserted_load, closed_load) AS closed_load) FROM loaded
