-- Bookings of the report year at real venues.
SELECT b.*, v.venue_name
FROM fct_booking b JOIN dim_venue v ON v.venue_key = b.venue_key AND v.is_test = false
WHERE activity_date_local BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
