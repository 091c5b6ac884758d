SELECT platform, venue_no,
       CASE WHEN email_raw IS NULL THEN 'missing'
            WHEN trim(email_raw, ' ') = '' THEN 'blank'
            WHEN email IS NULL THEN 'placeholder'
            WHEN email <> email_raw THEN 'changed'
            ELSE 'unchanged' END AS outcome,
       count(*) AS records, count(DISTINCT email) AS addresses
FROM stage_customers
GROUP BY ALL
