WITH split AS (
    SELECT booking_key FROM fct_payment WHERE payment_type = 'collection' GROUP BY booking_key HAVING count(*) > 1
)
SELECT m.platform,
       CASE WHEN m.is_cancelled IS NULL THEN 'unknown status'
            WHEN refunded > collected THEN 'over-refunded'
            WHEN collected = 0 THEN 'unpaid'
            WHEN m.is_cancelled THEN
                IF(refunded = 0, 'deposit kept', IF(refunded < collected, 'fee kept', 'fully refunded'))
            ELSE IF(refunded != 0, 'goodwill refund', IF(net_takings = price_gross, 'paid in full', 'mismatch'))
       END AS pattern,
       count(*) AS bookings, count(split.booking_key) AS split_bookings,
       round(sum(m.net_takings_usd), 2) AS net_takings_usd
FROM mart_booking_takings m
JOIN fct_booking b ON b.booking_key = m.booking_key
LEFT JOIN split ON split.booking_key = m.booking_key
WHERE is_test = false
GROUP BY ALL
