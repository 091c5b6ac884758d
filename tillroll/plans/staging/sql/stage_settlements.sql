WITH contents AS (
    SELECT * EXCLUDE (landed_at), TRY_CAST(settle_value AS DECIMAL(12, 2)) AS amount, min(landed_at) AS landed_at
    FROM settlements
    GROUP BY ALL
)
SELECT m.site_no, settle_no, ticket_no, IF(amount < 0, 'refund', 'collection') AS payment_type, amount,
       s.iso_currency AS currency, lower(instrument) AS method,
       TRY_CAST(trim(settle_local) AS TIMESTAMP) AS paid_at_local, c.utc_time AS paid_at_utc, landed_at
FROM contents m
LEFT JOIN sites s ON s.site_no = m.site_no
LEFT JOIN site_clock c ON c.site_no = m.site_no AND c.text = settle_local
