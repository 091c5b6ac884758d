-- Each table's size follows from the staged rows that had landed by the time of the build.
WITH builds(before, cut) AS (VALUES (true, TIMESTAMP '2025-12-01'), (false, TIMESTAMP 'infinity')),
records AS (
    SELECT before, s.*
    FROM stage_customers s
    JOIN (SELECT 'hopscotch' AS platform, operator_key AS venue_no, patron_key AS customer_no, landed_at FROM patrons
          UNION ALL SELECT 'apex', site_no, profile_no, landed_at FROM site_profiles
    ) USING (platform, venue_no, customer_no)
    JOIN builds ON landed_at < cut
),
booked AS (
    SELECT before, md5(format('hopscotch|reservation|{}', reservation_key)) AS booking_key,
           last(operator_key ORDER BY version_seq, landed_at) IN (SELECT operator_key FROM operators) AS listed
    FROM stage_booking_versions JOIN builds ON landed_at < cut
    GROUP BY before, reservation_key
    UNION ALL
    SELECT before, md5(format('apex|site={}|ticket|{}', site_no, ticket_no)), site_no IN (SELECT site_no FROM sites)
    FROM tickets JOIN builds ON landed_at < cut
),
paid AS (
    SELECT before, listed
    FROM payment_ledger JOIN builds ON landed_at < cut LEFT JOIN booked USING (before, booking_key)
),
sizes(tbl, before, n) AS (
    SELECT 'dim_venue', before, (SELECT count(*) FROM dim_venue) FROM builds
    UNION ALL SELECT 'dim_customer', before, 1 FROM records
    UNION ALL SELECT 'dim_person', before, count(DISTINCT email) + count(*) - count(email) FROM records GROUP BY before
    UNION ALL SELECT 'dim_fx_daily', before,
        (max(rate_date) - min(rate_date) + 1) * (count(DISTINCT nullif(currency, 'USD')) + 1)
              FROM rate_statements JOIN builds ON landed_at < cut GROUP BY before
    UNION ALL SELECT 'fct_booking', before, 1 FROM booked
    UNION ALL SELECT 'fct_booking_version', before, 1 FROM fct_booking_version JOIN builds ON landed_at < cut
    UNION ALL SELECT 'fct_payment', before, 1 FROM paid WHERE listed
    UNION ALL SELECT 'mart_booking_takings', before, 1 FROM booked WHERE listed
    UNION ALL SELECT 'orphan_payments', before, 1 FROM paid WHERE listed IS NULL
    UNION ALL SELECT unnest(['dim_customer', 'dim_person', 'dim_fx_daily', 'fct_booking', 'fct_booking_version',
                             'fct_payment', 'mart_booking_takings', 'orphan_payments']), before, 0 FROM builds
)
SELECT tbl, CAST(sum(n) FILTER (before) AS BIGINT) AS n_before, CAST(sum(n) FILTER (NOT before) AS BIGINT) AS n_after
FROM sizes
GROUP BY tbl
