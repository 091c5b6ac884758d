WITH implied AS (
    SELECT *, unnest(IF(is_cancelled, [1, 2], [1])) AS step FROM stage_tickets
),
states AS (
    SELECT md5(format('hopscotch|reservation|{}', reservation_key)) AS booking_key, version_seq AS version_no,
           valid_from_utc, is_cancelled, party_size, price_gross, currency, false AS is_inferred, landed_at
    FROM stage_booking_versions
    UNION ALL
    SELECT md5(format('apex|site={}|ticket|{}', site_no, ticket_no)), step, [booked_at_utc, cancelled_at_utc][step],
           step = 2, party_size, price_gross, currency, true, landed_at
    FROM implied
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY booking_key ORDER BY version_no, landed_at) AS place FROM states
)
SELECT own.booking_key, own.version_no, own.valid_from_utc, successor.valid_from_utc AS valid_to_utc,
       successor.valid_from_utc IS NULL AS is_current, own.is_cancelled, own.party_size, own.price_gross, own.currency,
       own.is_inferred, own.landed_at
FROM numbered own
LEFT JOIN numbered successor ON successor.booking_key = own.booking_key AND successor.place = own.place + 1
