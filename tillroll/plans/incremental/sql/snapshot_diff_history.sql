WITH looks AS (
    SELECT DISTINCT site_no, ticket_no, landed_at,
           {profile_no: profile_no, product: trim(product_label, ' '), party_size: TRY_CAST(head_count AS INTEGER),
            price_gross: TRY_CAST(TRY_CAST(gross_minor AS BIGINT) * 0.01 AS DECIMAL(12, 2)),
            activity_start_local: TRY_CAST(trim(session_local) AS TIMESTAMP), is_cancelled: outcome = 'WITHDRAWN'}
                AS state
    FROM ticket_pulls
),
changes AS (
    SELECT * FROM looks
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY site_no, ticket_no ORDER BY landed_at)
)
SELECT site_no, ticket_no, row_number() OVER w AS version_no, landed_at AS valid_from_utc,
       lead(landed_at) OVER w AS valid_to_utc, valid_to_utc IS NULL AS is_current, state.*
FROM changes
WINDOW w AS (PARTITION BY site_no, ticket_no ORDER BY landed_at)
