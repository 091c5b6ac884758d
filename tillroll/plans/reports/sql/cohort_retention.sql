WITH visits AS (
    SELECT person_key, activity_date_local AS visited, min(activity_date_local) OVER (PARTITION BY person_key) AS began
    FROM fct_booking JOIN dim_venue USING (venue_key)
    WHERE is_test = false AND is_cancelled = false AND person_key IS NOT NULL AND activity_date_local IS NOT NULL
),
active AS (
    SELECT strftime(began, '%Y-%m') AS cohort_month,
           CAST(date_diff('month', began, visited) AS INTEGER) AS months_since,
           count(DISTINCT person_key) AS people
    FROM visits
    GROUP BY ALL
)
SELECT later.*, origin.people AS cohort_people, later.people / origin.people AS retention
FROM active later JOIN active origin ON origin.cohort_month = later.cohort_month AND origin.months_since = 0
