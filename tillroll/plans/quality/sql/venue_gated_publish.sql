WITH faults AS (
    SELECT venue_key, platform,
           (SELECT count(DISTINCT check_name) FROM failing_bookings f WHERE f.venue_key = v.venue_key)
               + IF(tz || currency IS NULL, 1, 0) AS failed_checks
    FROM dim_venue v
),
assessed AS (SELECT *, failed_checks = 0 AS published FROM faults)
SELECT *,
       (SELECT count(*) FROM fct_booking t WHERE published AND t.venue_key = a.venue_key) AS bookings,
       (SELECT count(*) FROM fct_payment t WHERE published AND t.venue_key = a.venue_key) AS payments,
       (SELECT round(coalesce(sum(t.net_takings_usd), 0), 2)
        FROM mart_booking_takings t WHERE published AND t.venue_key = a.venue_key) AS net_takings_usd
FROM assessed a
