WITH gaps AS (
    SELECT operator_key, landed_at,
           landed_at > lag(landed_at) OVER (PARTITION BY operator_key ORDER BY landed_at) + INTERVAL 72 HOUR
               AS after_gap
    FROM reservation_versions
),
numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY operator_key ORDER BY landed_at) AS spell FROM gaps
)
SELECT operator_key, min(landed_at) AS spell_start, max(landed_at) AS spell_end, count(*) AS n
FROM numbered
GROUP BY operator_key, spell
