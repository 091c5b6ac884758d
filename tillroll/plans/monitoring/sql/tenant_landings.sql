-- When each row that names its venue landed.
SELECT 'patrons' AS tbl, operator_key AS venue_no, landed_at FROM patrons
UNION ALL SELECT 'reservation_versions', operator_key, landed_at FROM reservation_versions
UNION ALL SELECT 'site_profiles', site_no, landed_at FROM site_profiles
UNION ALL SELECT 'tickets', site_no, landed_at FROM tickets
UNION ALL SELECT 'settlements', site_no, landed_at FROM settlements
