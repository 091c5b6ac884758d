SELECT * EXCLUDE (is_current, landed_at)
FROM fct_booking_version
WHERE valid_from_utc <= TIMESTAMP '2025-07-01'
QUALIFY row_number() OVER (PARTITION BY booking_key ORDER BY version_no DESC, landed_at DESC) = 1
