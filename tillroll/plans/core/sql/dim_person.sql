SELECT person_key, email, IF(email IS NULL, 'unmatched', 'email') AS match_method, count(*) AS customer_records,
       count(DISTINCT platform) AS platforms
FROM dim_customer
GROUP BY person_key, email
