WITH resends AS (
    SELECT md5(format('apex|site={}|settlement|{}', site_no, settle_no)) AS payment_key, min(landed_at) AS landed_at,
           count(*) - 1 AS copies
    FROM settlements GROUP BY site_no, settle_no, ticket_no, settle_value, settle_local, instrument
)
SELECT m.venue_key, venue_name, m.platform, strftime(activity_date_local, '%Y-%m') AS month,
       IF(m.platform = 'apex', 'settlements', 'money_movements') AS tbl, landed_at, count(*) AS payments,
       CAST(coalesce(sum(copies), 0) AS BIGINT) AS copies_dropped,
       count(*) FILTER (amount IS NULL OR fx_rate IS NULL) AS unconverted,
       CAST(coalesce(sum(CAST(amount AS DECIMAL(19, 2)) * fx_rate), 0) AS DECIMAL(38, 8)) AS net_takings_usd
FROM fct_payment p
JOIN mart_booking_takings m USING (booking_key)
LEFT JOIN resends USING (payment_key, landed_at)
WHERE NOT is_test AND year(activity_date_local) = 2025
GROUP BY ALL
