WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY email, venue_key) AS at_venue,
           count(name) OVER (PARTITION BY email, name) AS uses
    FROM named_customers
    WHERE email IS NOT NULL
)
SELECT email, count(*) AS records, count(DISTINCT venue_key) AS venues, count(DISTINCT name) AS names,
       max(at_venue) AS most_at_one_venue, first(name ORDER BY uses DESC, name) AS top_name
FROM counted
GROUP BY email
HAVING greatest(count(DISTINCT name), most_at_one_venue) > 1
