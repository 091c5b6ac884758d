WITH valued AS (
    SELECT p.*, CAST(amount AS DECIMAL(19, 2)) * usd_per_unit AS usd
    FROM fct_payment p
    LEFT JOIN dim_fx_daily r ON r.currency = p.currency AND rate_date = CAST(paid_at_local AS DATE)
    WHERE year(paid_at_local) = 2025 AND venue_key IN (SELECT venue_key FROM dim_venue WHERE is_test = false)
)
SELECT venue_key, strftime(paid_at_local, '%Y-%m') AS month, method, count(*) AS payments,
       count(*) - count(usd) AS unconverted,
       round(coalesce(sum(IF(payment_type = 'collection', usd, 0)), 0), 2) AS collected_usd,
       round(coalesce(sum(IF(payment_type = 'refund', -usd, 0)), 0), 2) AS refunded_usd,
       round(coalesce(sum(usd), 0), 2) AS net_usd
FROM valued
GROUP BY ALL
