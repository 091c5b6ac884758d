SELECT *, min(landed_at) OVER (PARTITION BY site_no, ticket_no) AS first_landed_at
FROM ticket_pulls
QUALIFY row_number() OVER (PARTITION BY site_no, ticket_no ORDER BY landed_at DESC) = 1
