WITH midnights AS (SELECT unnest(range(TIMESTAMP '2025-01-01', TIMESTAMP '2026-01-01', INTERVAL 1 DAY)) AS instant),
in_force AS (
    SELECT venue_key, instant, v.is_cancelled, v.party_size, b.is_cancelled AS ends_cancelled
    FROM fct_booking b
    JOIN fct_booking_version v USING (booking_key)
    JOIN midnights ON valid_from_utc <= instant AND instant < activity_start_utc
    QUALIFY row_number() OVER (PARTITION BY booking_key, instant ORDER BY version_no DESC, landed_at DESC) = 1
)
SELECT venue_key, CAST(instant AS DATE) AS snapshot_date, count(*) AS open_bookings,
       CAST(coalesce(sum(party_size), 0) AS BIGINT) AS guests, count(*) FILTER (ends_cancelled) AS later_cancelled
FROM in_force
WHERE is_cancelled = false
GROUP BY ALL
