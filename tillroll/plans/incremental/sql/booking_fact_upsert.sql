SELECT booking_key, platform, venue_key, customer_key, person_key, product, b.party_size, b.price_gross, b.currency,
       booked_at_utc, activity_start_utc, activity_date_local, b.is_cancelled, cancelled_at_utc, version_count,
       min(load_no) AS first_load, max(load_no) AS last_load
FROM fct_booking b
JOIN fct_booking_version USING (booking_key)
JOIN load_periods ON landed_at >= load_start AND landed_at < load_end
GROUP BY ALL
