WITH days AS (
    SELECT venue_key, DATE '2025-01-01' + CAST(unnest(range(365)) AS INTEGER) AS activity_date
    FROM (SELECT DISTINCT venue_key FROM reported_bookings)
),
daily AS (
    SELECT venue_key, activity_date_local AS d, count(*) AS n, sum(net_takings_usd) AS usd
    FROM mart_booking_takings
    GROUP BY ALL
)
SELECT venue_key, activity_date, CAST(sum(IF(d = activity_date, n, 0)) AS BIGINT) AS bookings,
       round(coalesce(sum(usd) FILTER (d = activity_date), 0), 2) AS usd_day,
       round(coalesce(sum(usd) FILTER (activity_date - d BETWEEN 0 AND 6), 0), 2) AS usd_7d,
       round(coalesce(sum(usd) FILTER (activity_date - d BETWEEN 0 AND 27), 0), 2) AS usd_28d,
       round(coalesce(sum(usd) FILTER (d BETWEEN DATE '2025-01-01' AND activity_date), 0), 2) AS usd_ytd
FROM days JOIN daily USING (venue_key)
GROUP BY venue_key, activity_date
