-- Failures traced to bookings, plus those of the checks that concern whole tables.
WITH whole_tables AS (
    SELECT MAP {'dim_venue key unique': count(*) - count(DISTINCT venue_key),
                'venue has timezone and currency': count(*) - count(tz || currency)} AS counts FROM dim_venue
    UNION ALL
    SELECT MAP {'dim_customer key unique': count(*) - count(DISTINCT customer_key),
                'customers with no usable email (cannot be matched)': count(*) - count(email)} FROM dim_customer
    UNION ALL
    SELECT MAP {'dim_fx_daily key unique': count(*) - count(DISTINCT concat(rate_date, currency)),
                'FX rate not stale (carried > 5 days)': count(*) FILTER (published_on + 5 < rate_date)}
    FROM dim_fx_daily
    UNION ALL
    SELECT MAP {'payments quarantined (booking not in extract)': count(*)} FROM orphan_payments
    UNION ALL
    SELECT MAP {'no money lost between staging and core': IF(sum(amount) != 0, 1, 0)}
    FROM (SELECT amount FROM payment_ledger EXCEPT ALL SELECT amount FROM fct_payment
          EXCEPT ALL SELECT amount FROM orphan_payments)
),
found AS (
    SELECT check_name, failures FROM failing_bookings
    UNION ALL SELECT unnest(map_keys(counts)), unnest(map_values(counts)) FROM whole_tables
)
SELECT family, severity, check_name, CAST(coalesce(sum(failures), 0) AS BIGINT) AS failures
FROM check_catalog LEFT JOIN found USING (check_name)
GROUP BY ALL
