SELECT b.booking_key, b.platform, b.venue_key, v.venue_name, v.is_test, b.activity_date_local, b.is_cancelled,
       b.currency,
       money.*, r.usd_per_unit AS fx_rate,
       CAST(CAST(money.net_takings AS DECIMAL(19, 2)) * r.usd_per_unit AS DECIMAL(37, 8)) AS net_takings_usd
FROM fct_booking b
JOIN dim_venue v ON v.venue_key = b.venue_key
LEFT JOIN dim_fx_daily r ON r.currency = b.currency AND r.rate_date = b.activity_date_local,
LATERAL (
    SELECT CAST(coalesce(sum(IF(payment_type = 'collection', amount, 0)), 0) AS DECIMAL(18, 2)) AS collected,
           CAST(coalesce(sum(IF(payment_type = 'refund', -amount, 0)), 0) AS DECIMAL(18, 2)) AS refunded,
           CAST(coalesce(sum(amount), 0) AS DECIMAL(18, 2)) AS net_takings
    FROM fct_payment p
    WHERE p.booking_key = b.booking_key
) money
