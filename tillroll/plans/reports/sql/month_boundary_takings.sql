SELECT b.venue_key, strftime(activity_start_local, '%Y-%m') AS local_month,
       strftime(activity_start_utc, '%Y-%m') AS utc_month, count(*) AS bookings,
       round(coalesce(sum(m.net_takings_usd), 0), 2) AS net_takings_usd
FROM fct_booking b JOIN mart_booking_takings m USING (booking_key)
WHERE is_test = false AND local_month != utc_month
GROUP BY ALL
