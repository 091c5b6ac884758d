-- When each booking first appeared in its feed.
SELECT md5(format('hopscotch|reservation|{}', reservation_key)) AS booking_key, min(landed_at) AS booking_landed_at
FROM reservation_versions
GROUP BY reservation_key
UNION ALL
SELECT md5(format('apex|site={}|ticket|{}', site_no, ticket_no)), landed_at FROM tickets
