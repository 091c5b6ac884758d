WITH gap_days AS (
    SELECT *, rate_date - CAST(row_number() OVER (PARTITION BY currency ORDER BY rate_date) AS INTEGER) AS run
    FROM dim_fx_daily
    WHERE is_carried_forward OR usd_per_unit IS NULL
),
gaps AS (
    SELECT currency, min(rate_date) AS gap_start, max(rate_date) AS gap_end, CAST(count(*) AS INTEGER) AS gap_days,
           IF(count(usd_per_unit) = 0, 'missing', IF(count(*) > 5, 'stale', 'carried')) AS status
    FROM gap_days
    GROUP BY currency, run
)
SELECT g.*, count(booking_key) AS bookings, coalesce(sum(net_takings), 0) AS net_takings
FROM gaps g
LEFT JOIN mart_booking_takings m ON m.currency = g.currency AND activity_date_local BETWEEN gap_start AND gap_end
GROUP BY ALL
