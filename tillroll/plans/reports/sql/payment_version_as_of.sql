WITH running AS (
    SELECT payment_key, landed_at, booking_key, paid_at_utc, amount,
           sum(coalesce(amount, 0))
               OVER (PARTITION BY booking_key ORDER BY paid_at_utc NULLS LAST, payment_key, landed_at) AS paid
    FROM fct_payment
)
SELECT p.* EXCLUDE (paid), version_no, is_cancelled, price_gross, CAST(paid AS DECIMAL(18, 2)) AS paid_to_date,
       CAST(price_gross - paid AS DECIMAL(18, 2)) AS balance_due
FROM running p
LEFT JOIN fct_booking_version v ON v.booking_key = p.booking_key AND valid_from_utc <= paid_at_utc
QUALIFY row_number() OVER (PARTITION BY payment_key, p.landed_at ORDER BY version_no DESC, v.landed_at DESC) = 1
