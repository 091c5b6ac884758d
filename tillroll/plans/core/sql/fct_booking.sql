WITH named AS (
    SELECT *, 'hopscotch' AS platform, format('{}', reservation_key) AS source_booking_id,
           format('hopscotch|reservation|{}', reservation_key) AS booking,
           format('hopscotch|operator|{}', operator_key) AS venue,
           format('hopscotch|patron|{}', patron_key) AS guest
    FROM reservation_states
    UNION ALL BY NAME
    SELECT *, 'apex' AS platform, format('{}-{}', site_no, ticket_no) AS source_booking_id,
           format('apex|site={}|ticket|{}', site_no, ticket_no) AS booking,
           format('apex|site|{}', site_no) AS venue,
           format('apex|site={}|profile|{}', site_no, profile_no) AS guest,
           IF(is_cancelled, 2, 1) AS version_count
    FROM stage_tickets
)
SELECT md5(booking) AS booking_key, platform, md5(venue) AS venue_key, md5(guest) AS customer_key, source_booking_id,
       product, party_size, price_gross, currency, booked_at_utc, booked_at_local, activity_start_utc,
       activity_start_local, is_cancelled, cancelled_at_utc, cancelled_at_local, version_count,
       (SELECT person_key FROM dim_customer c WHERE c.customer_key = md5(guest)) AS person_key,
       CAST(activity_start_local AS DATE) AS activity_date_local,
       activity_date_local - CAST(booked_at_local AS DATE) AS lead_time_days
FROM named
