WITH labelled AS (
    SELECT *, count(*) OVER (PARTITION BY venue_key, product) AS uses FROM fct_booking WHERE product <> ''
)
SELECT md5(venue_key || '|product|' || lower(product)) AS product_key, venue_key, lower(product) AS product_code,
       first(product ORDER BY uses DESC, product) AS product_name, count(*) AS bookings,
       count(DISTINCT product) AS spellings,
       min(activity_date_local) AS first_activity_date, max(activity_date_local) AS last_activity_date
FROM labelled
GROUP BY ALL
