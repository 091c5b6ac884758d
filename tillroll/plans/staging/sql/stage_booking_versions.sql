WITH contents AS (
    SELECT * EXCLUDE (landed_at), min(landed_at) AS landed_at FROM reservation_versions GROUP BY ALL
),
readable AS (
    SELECT * EXCLUDE (party_size, price_net, price_tax, session_start_ts, booked_ts, valid_from_ts),
           TRY_CAST(party_size AS INTEGER) AS party_size,
           TRY_CAST(COLUMNS('^price_') AS DECIMAL(12, 2)),
           TRY_CAST(trim(COLUMNS('_ts$')) AS TIMESTAMPTZ)
    FROM contents
)
SELECT reservation_key, version_seq, operator_key, patron_key, trim(offering, ' ') AS product, lifecycle,
       lifecycle = 'CANCELLED' AS is_cancelled, party_size, price_net, price_tax,
       CAST(price_net + price_tax AS DECIMAL(13, 2)) AS price_gross, iso_currency AS currency,
       session_start_ts AT TIME ZONE 'UTC' AS activity_start_utc,
       booked_ts AT TIME ZONE 'UTC' AS booked_at_utc,
       valid_from_ts AT TIME ZONE 'UTC' AS valid_from_utc,
       session_start_ts AT TIME ZONE tz AS activity_start_local,
       booked_ts AT TIME ZONE tz AS booked_at_local,
       valid_from_ts AT TIME ZONE tz AS valid_from_local,
       landed_at
FROM readable
LEFT JOIN operator_zones USING (operator_key)
