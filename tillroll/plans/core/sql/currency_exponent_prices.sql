WITH priced AS (
    SELECT site_no, ticket_no, iso_currency AS currency,
           CASE WHEN iso_currency IN ('ISK', 'JPY', 'KRW') THEN 0
                WHEN iso_currency IN ('BHD', 'JOD', 'KWD') THEN 3
                WHEN iso_currency IS NOT NULL THEN 2 END AS exponent,
           CAST(TRY_CAST(gross_minor AS BIGINT) * CAST(pow(0.1, exponent) AS DECIMAL(4, 3)) AS DECIMAL(22, 3))
               AS price_gross,
           (SELECT CAST(coalesce(sum(amount), 0) AS DECIMAL(18, 2))
            FROM stage_settlements s
            WHERE s.site_no = t.site_no AND s.ticket_no = t.ticket_no AND payment_type = 'collection') AS collected
    FROM tickets t LEFT JOIN sites USING (site_no)
)
SELECT *, collected = price_gross AS is_settled FROM priced
