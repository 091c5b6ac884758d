WITH spent AS (
    SELECT b.venue_key, person_key, count(*) AS bookings, round(coalesce(sum(net_takings_usd), 0), 2) AS usd
    FROM reported_bookings b JOIN mart_booking_takings USING (booking_key)
    WHERE person_key IS NOT NULL
    GROUP BY ALL
)
SELECT venue_key, CAST(row_number() OVER (PARTITION BY venue_key ORDER BY usd DESC, person_key) AS INTEGER) AS position,
       person_key, bookings, usd AS net_takings_usd
FROM spent
QUALIFY position <= 10
