WITH sent(platform, venue, record, email_raw, given, family, landed_at, is_update) AS (
    SELECT 'hopscotch', format('hopscotch|operator|{}', operator_key), format('hopscotch|patron|{}', patron_key),
           contact_email, given_name, family_name, landed_at, is_update
    FROM (SELECT *, false AS is_update FROM patrons UNION ALL BY NAME SELECT *, true AS is_update FROM patron_updates)
    UNION ALL
    SELECT 'apex', format('apex|site|{}', site_no), format('apex|site={}|profile|{}', site_no, profile_no),
           mail, forename, surname, landed_at, is_update
    FROM (SELECT *, false AS is_update FROM site_profiles
          UNION ALL BY NAME SELECT *, true AS is_update FROM profile_updates)
)
SELECT md5(record) AS customer_key, platform, md5(venue) AS venue_key,
       IF(lower(trim(email_raw, ' ')) NOT IN ('', 'none@none.com', 'noemail@apexvenue.invalid'),
          lower(trim(email_raw, ' ')), NULL) AS email,
       trim(given, ' ') AS first_name, trim(family, ' ') AS last_name,
       md5(coalesce('email|' || email, 'unmatched|' || customer_key)) AS person_key, landed_at, is_update
FROM sent
