WITH written(site_no, record_no, column_name, text) AS (
    SELECT site_no, ticket_no, unnest(['opened_local', 'session_local', 'withdrawn_local']),
           unnest([opened_local, session_local, withdrawn_local])
    FROM tickets
    UNION ALL SELECT site_no, settle_no, 'settle_local', settle_local FROM settlements
)
SELECT DISTINCT site_no, record_no, column_name, local_time, IF(old_fits, 'repeated', 'skipped') AS kind,
       by_old_offset AS utc_taken, by_new_offset AS utc_other
FROM written JOIN site_clock USING (site_no, text)
WHERE by_old_offset <> by_new_offset AND old_fits = new_fits
