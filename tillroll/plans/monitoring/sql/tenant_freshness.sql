WITH expected(tbl, venue_no, listed) AS (
    SELECT unnest(['patrons', 'reservation_versions']), operator_key, true FROM operators
    UNION ALL SELECT unnest(['site_profiles', 'tickets', 'settlements']), site_no, true FROM sites
),
latest AS (
    SELECT tbl, venue_no, max(landed_at) AS last_landed_at, max(max(landed_at)) OVER () AS now
    FROM tenant_landings GROUP BY 1, 2
)
SELECT tbl, venue_no, listed IS NOT NULL AS is_listed, last_landed_at,
       date_sub('hour', last_landed_at, now) AS silent_hours,
       CASE WHEN silent_hours >= 168 THEN 'quiet' WHEN silent_hours < 168 THEN 'fresh' ELSE 'never' END AS status
FROM expected FULL JOIN latest USING (tbl, venue_no)
