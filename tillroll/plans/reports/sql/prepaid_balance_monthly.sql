WITH dated AS (
    SELECT p.*, activity_date_local, last_day(make_date(2025, unnest(range(1, 13)), 1)) AS month_end
    FROM fct_payment p JOIN fct_booking USING (booking_key)
    WHERE p.venue_key IN (SELECT venue_key FROM dim_venue WHERE is_test = false)
)
SELECT venue_key, currency, month_end, count(DISTINCT booking_key) AS bookings, coalesce(sum(amount), 0) AS prepaid
FROM dated
WHERE CAST(paid_at_local AS DATE) <= month_end AND month_end < activity_date_local
GROUP BY ALL
