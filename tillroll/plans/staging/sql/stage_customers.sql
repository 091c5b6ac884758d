WITH entered(platform, venue_no, customer_no, email_raw, given, family, registered_at_utc, registered_at_local) AS (
    SELECT 'hopscotch', operator_key, patron_key, contact_email, given_name, family_name,
           TRY_CAST(trim(registered_ts) AS TIMESTAMPTZ) AT TIME ZONE 'UTC', NULL
    FROM patrons
    UNION ALL
    SELECT 'apex', p.site_no, profile_no, mail, forename, surname, c.utc_time, TRY_CAST(trim(joined_local) AS TIMESTAMP)
    FROM site_profiles p
    LEFT JOIN site_clock c ON c.site_no = p.site_no AND c.text = p.joined_local
)
SELECT platform, venue_no, customer_no, email_raw,
       IF(lower(trim(email_raw, ' ')) NOT IN ('', 'none@none.com', 'noemail@apexvenue.invalid'),
          lower(trim(email_raw, ' ')), NULL) AS email,
       trim(given, ' ') AS first_name, trim(family, ' ') AS last_name, registered_at_utc, registered_at_local
FROM entered
