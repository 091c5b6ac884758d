SELECT payment_key, landed_at, booking_key, platform, amount, currency, own.load_no AS quarantined_load,
       booked.load_no AS promoted_load, IF(booked.load_no IS NULL, 'waiting', 'promoted') AS status
FROM payment_ledger
LEFT JOIN booking_arrivals USING (booking_key)
JOIN load_periods own ON landed_at >= own.load_start AND landed_at < own.load_end
LEFT JOIN load_periods booked ON booking_landed_at >= booked.load_start AND booking_landed_at < booked.load_end
WHERE coalesce(booked.load_no > own.load_no, true)
