WITH visitors AS (
    SELECT venue_key, platform, person_key, count(*) OVER (PARTITION BY venue_key) AS people
    FROM reported_bookings
    WHERE person_key IS NOT NULL
    GROUP BY venue_key, platform, person_key
)
SELECT a.venue_key AS venue_key_a, b.venue_key AS venue_key_b, count(*) AS shared_people, a.people AS people_a,
       b.people AS people_b, count(*) / (a.people + b.people - count(*)) AS jaccard,
       a.platform != b.platform AS cross_platform
FROM visitors a JOIN visitors b ON a.person_key = b.person_key AND a.venue_key < b.venue_key
GROUP BY a.venue_key, b.venue_key, a.people, b.people, a.platform, b.platform
