WITH landed(platform, source_customer_id, landed_at) AS (
    SELECT 'hopscotch', format('{}', patron_key), landed_at FROM patrons
    UNION ALL SELECT 'apex', format('{}-{}', site_no, profile_no), landed_at FROM site_profiles
)
SELECT p.*, min(load_no) AS first_load, max(load_no) AS last_load
FROM dim_person p
JOIN dim_customer USING (person_key)
JOIN landed USING (platform, source_customer_id)
JOIN load_periods ON landed_at >= load_start AND landed_at < load_end
GROUP BY ALL
