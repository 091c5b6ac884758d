-- The checks by family.
SELECT family, IF(family = 'warnings', 'warn', 'error') AS severity, unnest(names) AS check_name
FROM (VALUES
    ('keys', ['dim_venue key unique', 'dim_customer key unique', 'dim_fx_daily key unique', 'fct_booking key unique',
              'fct_booking_version key unique', 'fct_payment key unique']),
    ('relationships', ['booking has venue', 'booking has customer', 'customer belongs to booking venue',
                       'venue has timezone and currency']),
    ('times', ['booking has local activity time', 'booked before activity', 'cancelled after booked']),
    ('currency', ['booking currency = venue currency', 'payment currency = booking currency',
                  'FX rate exists for every activity date', 'FX rate not stale (carried > 5 days)']),
    ('history', ['versions numbered 1..n without gaps', 'exactly one current version per booking',
                 'current version status = booking status', 'cancelled bookings are never reinstated']),
    ('money', ['collections positive, refunds negative', 'refunds do not exceed collections',
               'apex: money collected = ticket value', 'hopscotch: live booking with no refund nets to price',
               'no money lost between staging and core']),
    ('warnings', ['payments quarantined (booking not in extract)',
                  'customers with no usable email (cannot be matched)'])
) families(family, names)
