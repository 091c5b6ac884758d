WITH booked AS (SELECT reservation_key, min(landed_at) AS booking_landed_at FROM reservation_versions GROUP BY 1)
SELECT movement_key, reservation_key, amount, currency,
       IF(booking_landed_at IS NULL, 'quarantined', 'placed') AS status,
       booking_landed_at, date_sub('second', least(landed_at, booking_landed_at), booking_landed_at) AS waited_seconds
FROM stage_movements LEFT JOIN booked USING (reservation_key)
