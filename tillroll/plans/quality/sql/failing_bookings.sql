-- A scorecard per booking with one column per check, worked out from lists of its versions and payments.
WITH states AS (SELECT booking_key, list(v) AS states FROM fct_booking_version v GROUP BY booking_key),
ranked AS (SELECT *, row_number() OVER (PARTITION BY payment_key ORDER BY landed_at) AS arrival FROM fct_payment),
paid AS (SELECT booking_key, list(ranked) AS paid FROM ranked GROUP BY booking_key),
claims AS (
    SELECT md5(format('hopscotch|reservation|{}', reservation_key)) AS booking_key,
           count(DISTINCT [operator_key, patron_key]) AS owners
    FROM reservation_versions
    GROUP BY reservation_key
),
scorecard AS (
    SELECT b.booking_key, b.platform, b.venue_key, b.source_booking_id,
           owners - 1 AS "fct_booking key unique",
           len(states) - list_unique([s.version_no FOR s IN states]) AS "fct_booking_version key unique",
           len([p FOR p IN paid IF p.arrival > 1]) AS "fct_payment key unique",
           venue.venue_key IS NULL AS "booking has venue",
           guest.customer_key IS NULL AS "booking has customer",
           guest.venue_key != b.venue_key AS "customer belongs to booking venue",
           activity_start_utc - activity_start_local IS NULL AS "booking has local activity time",
           activity_start_utc < booked_at_utc AS "booked before activity",
           cancelled_at_utc < booked_at_utc AS "cancelled after booked",
           venue.currency != b.currency AS "booking currency = venue currency",
           len([p FOR p IN paid IF p.currency != b.currency]) AS "payment currency = booking currency",
           mart.booking_key IS NOT NULL AND fx_rate IS NULL AS "FX rate exists for every activity date",
           [list_min([s.version_no FOR s IN states]), list_max([s.version_no FOR s IN states])] != [1, len(states)]
               AS "versions numbered 1..n without gaps",
           len([s FOR s IN states IF s.is_current]) != 1 AS "exactly one current version per booking",
           len([s FOR s IN states IF s.is_current AND s.is_cancelled != b.is_cancelled])
               AS "current version status = booking status",
           list_sum([len([t FOR t IN states IF NOT t.is_cancelled AND t.version_no > s.version_no])
                     FOR s IN states IF s.is_cancelled]) AS "cancelled bookings are never reinstated",
           len([p FOR p IN paid IF sign(p.amount) != MAP {'collection': 1, 'refund': -1}[p.payment_type]])
               AS "collections positive, refunds negative",
           collected < refunded AS "refunds do not exceed collections",
           price_gross != collected AND b.platform = 'apex' AS "apex: money collected = ticket value",
           price_gross != net_takings AND refunded = 0 AND b.is_cancelled = false AND b.platform = 'hopscotch'
               AS "hopscotch: live booking with no refund nets to price"
    FROM fct_booking b
    LEFT JOIN dim_venue venue ON venue.venue_key = b.venue_key
    LEFT JOIN dim_customer guest ON guest.customer_key = b.customer_key
    LEFT JOIN mart_booking_takings mart ON mart.booking_key = b.booking_key
    LEFT JOIN states ON states.booking_key = b.booking_key
    LEFT JOIN paid ON paid.booking_key = b.booking_key
    LEFT JOIN claims ON claims.booking_key = b.booking_key
),
counted AS (SELECT COLUMNS('^\w+$'), CAST(COLUMNS(' ') AS BIGINT) FROM scorecard)
SELECT check_name, booking_key, platform, venue_key, source_booking_id, failures
FROM (UNPIVOT counted ON COLUMNS(' ') INTO NAME check_name VALUE failures)
WHERE failures > 0
