WITH landed(platform, tbl, landed_at) AS (
    SELECT 'hopscotch', 'reservation_versions', landed_at FROM reservation_versions
    UNION ALL SELECT 'hopscotch', 'money_movements', landed_at FROM money_movements
    UNION ALL SELECT 'apex', 'tickets', landed_at FROM tickets
    UNION ALL SELECT 'apex', 'settlements', landed_at FROM settlements
)
SELECT platform, tbl, CAST(landed_at AS DATE) AS load_date, load_no, count(*) AS n, max(landed_at) AS last_landed_at
FROM landed JOIN load_periods ON landed_at >= load_start AND landed_at < load_end
GROUP BY ALL
