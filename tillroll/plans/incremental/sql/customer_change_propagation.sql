WITH states AS (
    SELECT load_no, customer_key, last(person_key ORDER BY landed_at, is_update) AS person_key
    FROM customer_rows JOIN load_periods ON landed_at < load_end GROUP BY ALL
),
owners AS (
    SELECT load_no, md5(format('hopscotch|patron|{}', last(patron_key ORDER BY version_seq, landed_at))) AS customer_key
    FROM stage_booking_versions JOIN load_periods ON landed_at < load_end GROUP BY load_no, reservation_key
    UNION ALL
    SELECT load_no, md5(format('apex|site={}|profile|{}', site_no, profile_no))
    FROM tickets JOIN load_periods ON landed_at < load_end
),
booked AS (SELECT load_no, person_key, count(*) AS n FROM owners JOIN states USING (load_no, customer_key) GROUP BY ALL),
compared AS (
    SELECT load_no, person_key, count(was) AS had, count(*) - count(was) AS gained, count(*) - count(now) AS lost,
           count(now) AS customer_records
    FROM (SELECT *, true AS now FROM states)
    FULL JOIN (SELECT * REPLACE (load_no + 1 AS load_no), true AS was FROM states)
        USING (load_no, customer_key, person_key)
    WHERE load_no IN (2, 3) GROUP BY ALL
)
SELECT load_no, person_key, IF(had = 0, 'created', IF(customer_records = 0, 'removed', 'changed')) AS change,
       gained, lost, customer_records, coalesce(n, 0) AS bookings
FROM compared LEFT JOIN booked USING (load_no, person_key)
WHERE gained + lost > 0
