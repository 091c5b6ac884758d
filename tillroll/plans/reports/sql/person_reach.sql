WITH visits AS (
    SELECT person_key, list(b) AS made, coalesce(list(b) FILTER (is_cancelled = false), []) AS kept
    FROM reported_bookings b
    GROUP BY person_key
    HAVING person_key IS NOT NULL
),
counted(person_key, venues_all, platforms_all, venues_live, platforms_live) AS (
    SELECT person_key, list_unique([b.venue_key FOR b IN made]), list_unique([b.platform FOR b IN made]),
           list_unique([b.venue_key FOR b IN kept]), list_unique([b.platform FOR b IN kept])
    FROM visits
)
SELECT person_key, CAST(COLUMNS(* EXCLUDE (person_key)) AS BIGINT) FROM counted
