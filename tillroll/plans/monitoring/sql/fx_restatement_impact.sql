WITH first_published AS (
    SELECT currency, rate_date AS published_on, first(rate ORDER BY landed_at, rate DESC) AS rate
    FROM rate_statements
    WHERE currency != 'USD'
    GROUP BY ALL
),
valued AS (
    SELECT m.*, coalesce(f.rate, fx_rate) AS original_rate
    FROM mart_booking_takings m
    JOIN dim_fx_daily d ON d.currency = m.currency AND d.rate_date = m.activity_date_local
    LEFT JOIN first_published f ON f.currency = d.currency AND f.published_on = d.published_on
)
SELECT venue_key, strftime(activity_date_local, '%Y-%m') AS month,
       count(*) FILTER (original_rate != fx_rate) AS affected_bookings,
       round(sum(CAST(net_takings AS DECIMAL(19, 2)) * original_rate), 2) AS usd_original,
       round(sum(net_takings_usd), 2) AS usd_restated, usd_restated - usd_original AS usd_change
FROM valued
GROUP BY 1, 2
HAVING affected_bookings > 0
