WITH dated AS (
    SELECT *, CAST(landed_at AS DATE) AS since, max(CAST(landed_at AS DATE)) OVER () AS last_day
    FROM payment_ledger LEFT JOIN booking_arrivals USING (booking_key)
),
waiting AS (
    SELECT *, since + CAST(unnest(range(least(CAST(booking_landed_at AS DATE), last_day + 1) - since)) AS INTEGER)
               AS backlog_date
    FROM dated
)
SELECT backlog_date, platform, currency, count(*) AS payments, count(*) FILTER (since = backlog_date) AS new_payments,
       coalesce(sum(amount), 0) AS amount, CAST(max(backlog_date - since) AS INTEGER) AS oldest_days
FROM waiting
GROUP BY backlog_date, platform, currency
