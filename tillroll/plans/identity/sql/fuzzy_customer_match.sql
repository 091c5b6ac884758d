-- DuckDB's levenshtein counts bytes, so one edit of a code point is tested directly; it changes at most four bytes.
WITH near AS (
    SELECT u.customer_key, k.person_key, u.name AS a, k.name AS b
    FROM named_customers u
    JOIN named_customers k ON k.venue_key = u.venue_key AND abs(length(u.name) - length(k.name)) <= 1
    WHERE u.email IS NULL AND k.email IS NOT NULL AND levenshtein(u.name, k.name) <= 4
),
closest AS (
    SELECT customer_key, person_key, IF(a = b, 0, 1) AS distance
    FROM near
    WHERE list_bool_or([a[:i - 1] = b[:i - 1] AND (a[i + 1:] IN (b[i + 1:], b[i:]) OR a[i:] = b[i + 1:])
                        FOR i IN range(1, length(a) + 2)])
    QUALIFY distance = min(distance) OVER (PARTITION BY customer_key)
)
SELECT u.customer_key, venue_key,
       ['none', 'matched', 'ambiguous'][1 + least(count(DISTINCT c.person_key), 2)] AS status,
       min(distance) AS distance, count(DISTINCT c.person_key) AS candidate_people,
       IF(candidate_people = 1, min(c.person_key), NULL) AS matched_person_key
FROM named_customers u LEFT JOIN closest c USING (customer_key)
WHERE email IS NULL
GROUP BY u.customer_key, venue_key
