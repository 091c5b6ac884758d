SELECT email, count(*) AS approx_records, (SELECT count(email) FROM stage_customers) AS total_records
FROM stage_customers
WHERE email IS NOT NULL
GROUP BY email
HAVING 1000 * count(*) >= (SELECT count(email) FROM stage_customers)
