SELECT date_trunc('hour', paid_at_utc) AS hour_start, currency, count(*) AS movements,
       count(*) FILTER (landed_at > paid_at_utc + INTERVAL 24 HOUR) AS late_movements,
       coalesce(sum(IF(payment_type = 'collection', amount, 0)), 0) AS collected,
       coalesce(sum(IF(payment_type = 'refund', -amount, 0)), 0) AS refunded, coalesce(sum(amount), 0) AS net
FROM stage_movements
WHERE paid_at_utc IS NOT NULL
GROUP BY ALL
