WITH hosts AS (SELECT booking_key, venue_key, tz FROM fct_booking JOIN dim_venue USING (venue_key))
SELECT payment_key, booking_key, venue_key, platform, source_payment_id, payment_type, amount, currency, method, memo,
       paid_at_utc, paid_at_utc AT TIME ZONE 'UTC' AT TIME ZONE tz AS paid_at_local, landed_at
FROM payment_ledger JOIN hosts USING (booking_key)
