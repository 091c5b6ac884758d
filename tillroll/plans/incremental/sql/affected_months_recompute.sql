-- The mart's totals are worked out afresh from the rows landed by the end of each load.
WITH known AS (
    SELECT load_no, md5(format('hopscotch|reservation|{}', reservation_key)) AS booking_key,
           md5(format('hopscotch|operator|{}', operator_key)) AS venue_key,
           CAST(activity_start_local AS DATE) AS held_on, currency
    FROM stage_booking_versions JOIN load_periods ON landed_at < load_end
    QUALIFY row_number() OVER (PARTITION BY load_no, reservation_key ORDER BY version_seq DESC, landed_at DESC) = 1
    UNION ALL
    SELECT load_no, md5(format('apex|site={}|ticket|{}', site_no, ticket_no)), md5(format('apex|site|{}', site_no)),
           CAST(activity_start_local AS DATE), currency
    FROM stage_tickets JOIN load_periods ON landed_at < load_end
),
paid AS (
    SELECT load_no, booking_key, CAST(sum(amount) AS DECIMAL(19, 2)) AS net
    FROM payment_ledger JOIN load_periods ON landed_at < load_end
    GROUP BY ALL
),
quoted AS (
    SELECT load_no, currency, rate_date, first(rate ORDER BY landed_at DESC, rate DESC) AS rate
    FROM rate_statements JOIN load_periods ON landed_at < load_end
    GROUP BY ALL
),
calendars AS (SELECT load_no, min(rate_date) AS first_day, max(rate_date) AS last_day FROM quoted GROUP BY load_no),
totals AS (
    SELECT k.load_no, venue_key, strftime(held_on, '%Y-%m') AS month, count(*) AS bookings,
           round(sum(net * IF(k.currency = 'USD', 1, rate)) FILTER (held_on BETWEEN first_day AND last_day), 2) AS usd
    FROM known k
    SEMI JOIN dim_venue USING (venue_key)
    LEFT JOIN paid USING (load_no, booking_key)
    LEFT JOIN calendars USING (load_no)
    ASOF LEFT JOIN quoted q ON q.load_no = k.load_no AND q.currency = k.currency AND held_on >= rate_date
    WHERE held_on IS NOT NULL
    GROUP BY ALL
),
previous AS (SELECT * REPLACE (load_no + 1 AS load_no) FROM totals)
SELECT load_no, venue_key, month, coalesce(previous.bookings, 0) AS bookings_before,
       coalesce(totals.bookings, 0) AS bookings_after,
       coalesce(previous.usd, 0) AS usd_before, coalesce(totals.usd, 0) AS usd_after
FROM totals FULL JOIN previous USING (load_no, venue_key, month)
WHERE load_no IN (2, 3) AND (bookings_before != bookings_after OR usd_before != usd_after)
