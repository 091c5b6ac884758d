SELECT platform, venue_name, CAST(hour(activity_start_local) AS INTEGER) AS start_hour, count(*) AS bookings
FROM reported_bookings
WHERE is_cancelled = false
GROUP BY ALL
