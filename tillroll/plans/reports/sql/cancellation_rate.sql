WITH bucketed AS (
    SELECT platform, is_cancelled,
           list_position([lead_time_days = 0, lead_time_days < 8, lead_time_days < 31, true], true) AS bucket
    FROM reported_bookings
)
SELECT platform, ['1. same day', '2. 1-7 days', '3. 8-30 days', '4. 31+ days'][bucket] AS lead_time,
       count(*) AS bookings,
       count(nullif(is_cancelled, false)) AS cancelled,
       (2000 * cancelled + bookings) // (2 * bookings) / 10 AS cancel_rate_pct
FROM bucketed
GROUP BY platform, bucket
