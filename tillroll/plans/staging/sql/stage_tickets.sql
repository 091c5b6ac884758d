SELECT t.site_no, ticket_no, profile_no, trim(product_label, ' ') AS product, outcome,
       outcome = 'WITHDRAWN' AS is_cancelled, TRY_CAST(head_count AS INTEGER) AS party_size,
       TRY_CAST(TRY_CAST(gross_minor AS BIGINT) * 0.01 AS DECIMAL(12, 2)) AS price_gross, s.iso_currency AS currency,
       TRY_CAST(trim(session_local) AS TIMESTAMP) AS activity_start_local,
       TRY_CAST(trim(opened_local) AS TIMESTAMP) AS booked_at_local,
       TRY_CAST(trim(withdrawn_local) AS TIMESTAMP) AS cancelled_at_local,
       started.utc_time AS activity_start_utc, opened.utc_time AS booked_at_utc, withdrawn.utc_time AS cancelled_at_utc,
       landed_at
FROM tickets t
LEFT JOIN sites s ON s.site_no = t.site_no
LEFT JOIN site_clock started ON started.site_no = t.site_no AND started.text = session_local
LEFT JOIN site_clock opened ON opened.site_no = t.site_no AND opened.text = opened_local
LEFT JOIN site_clock withdrawn ON withdrawn.site_no = t.site_no AND withdrawn.text = withdrawn_local
