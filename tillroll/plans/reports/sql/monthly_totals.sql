-- Bookings and dollars per venue name and month.
SELECT b.venue_name, b.platform, CAST(b.activity_date_local AS VARCHAR)[:7] AS month, count(*) AS bookings,
       CAST(sum(m.net_takings_usd) AS DECIMAL(38, 2)) AS net_takings_usd
FROM reported_bookings b JOIN mart_booking_takings m USING (booking_key)
GROUP BY ALL
