WITH lags(tbl, venue_no, seconds) AS (
    SELECT 'reservation_versions', operator_key, date_sub('second', valid_from_utc, landed_at)
    FROM stage_booking_versions
    UNION ALL
    SELECT 'settlements', site_no, date_sub('second', paid_at_utc, landed_at) FROM stage_settlements
)
SELECT tbl, venue_no, count(*) AS n, count(*) - count(seconds) AS untimed_rows,
       count(*) FILTER (seconds < 0) AS early_rows, count(*) FILTER (seconds / 3600 > 24) AS over_24h_rows,
       count(*) FILTER (seconds / 3600 > 72) AS over_72h_rows, count(*) FILTER (seconds / 3600 > 168) AS over_168h_rows,
       max(seconds) AS longest_lag_seconds
FROM lags
GROUP BY tbl, venue_no
