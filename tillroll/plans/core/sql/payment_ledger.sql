WITH named AS (
    SELECT *, 'hopscotch' AS platform,
           format('hopscotch|movement|{}', movement_key) AS payment,
           format('hopscotch|reservation|{}', reservation_key) AS booking,
           format('{}', movement_key) AS source_payment_id, format('{}', reservation_key) AS source_booking_id
    FROM stage_movements
    UNION ALL BY NAME
    SELECT *, 'apex' AS platform,
           format('apex|site={}|settlement|{}', site_no, settle_no) AS payment,
           format('apex|site={}|ticket|{}', site_no, ticket_no) AS booking,
           format('{}-{}', site_no, settle_no) AS source_payment_id,
           format('{}-{}', site_no, ticket_no) AS source_booking_id
    FROM stage_settlements
)
SELECT md5(payment) AS payment_key, md5(booking) AS booking_key, platform, source_payment_id, source_booking_id,
       payment_type, amount, currency, method, memo, paid_at_utc, landed_at
FROM named
