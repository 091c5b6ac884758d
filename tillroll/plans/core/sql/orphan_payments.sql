SELECT *, 'booking not found in extract' AS reason
FROM payment_ledger ANTI JOIN fct_booking USING (booking_key)
