SELECT b.venue_key, count(*) AS bookings, count(email) AS matchable_bookings,
       count(c.customer_key) - count(email) AS no_email_bookings,
       count(DISTINCT c.customer_key) FILTER (email IS NULL) AS no_email_records,
       count(*) - count(c.customer_key) AS no_customer_bookings
FROM reported_bookings b LEFT JOIN dim_customer c ON c.customer_key = b.customer_key
GROUP BY b.venue_key
