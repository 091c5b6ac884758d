WITH requested AS (
    SELECT lower(trim(email, ' ')) AS address, min(request_id) AS request_id FROM erasure_requests GROUP BY 1
)
SELECT customer_key, platform, venue_key,
       IF(request_id IS NULL, email, NULL) AS email,
       IF(request_id IS NULL, first_name, NULL) AS first_name,
       IF(request_id IS NULL, last_name, NULL) AS last_name,
       IF(request_id IS NULL, person_key, md5('unmatched|' || customer_key)) AS person_key,
       request_id IS NOT NULL AS erased, request_id,
       (SELECT count(*) FROM fct_booking b WHERE b.customer_key = c.customer_key) AS bookings
FROM dim_customer c LEFT JOIN requested ON address = c.email
