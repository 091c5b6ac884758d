WITH routed AS (
    SELECT l.*, CASE WHEN o.payment_key IS NOT NULL THEN 'quarantine'
                     WHEN p.payment_key IS NULL THEN 'unlisted venue'
                     WHEN v.is_test IS NULL THEN 'unflagged venue'
                     ELSE IF(v.is_test, 'test venue', 'real venue') END AS destination
    FROM payment_ledger l
    LEFT JOIN orphan_payments o ON o.payment_key = l.payment_key AND o.landed_at = l.landed_at
    LEFT JOIN fct_payment p ON p.payment_key = l.payment_key AND p.landed_at = l.landed_at
    LEFT JOIN dim_venue v ON v.venue_key = p.venue_key
)
SELECT platform, currency, destination, count(*) AS payments, coalesce(sum(amount), 0) AS amount
FROM routed GROUP BY ALL
