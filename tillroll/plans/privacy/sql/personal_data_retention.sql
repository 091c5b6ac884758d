WITH activity AS (
    SELECT c.customer_key, c.platform, c.venue_key, c.source_customer_id,
           max(greatest(registered_at_utc, booked_at_utc, activity_start_utc)) AS last_seen,
           count(booking_key) AS bookings,
           CAST(list_count([email, first_name, last_name]) AS INTEGER) AS fields_cleared
    FROM dim_customer c LEFT JOIN fct_booking USING (customer_key)
    GROUP BY ALL
),
landed(platform, source_customer_id, landed_at) AS (
    SELECT 'hopscotch', format('{}', patron_key), landed_at FROM patrons
    UNION ALL SELECT 'apex', format('{}-{}', site_no, profile_no), landed_at FROM site_profiles
)
SELECT customer_key, platform, venue_key, coalesce(last_seen, landed_at) AS last_active_utc, bookings, fields_cleared
FROM activity JOIN landed USING (platform, source_customer_id)
WHERE last_active_utc < DATE '2026-02-01' - 365
