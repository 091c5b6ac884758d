SELECT md5(format('hopscotch|operator|{}', operator_key)) AS venue_key, 'hopscotch' AS platform,
       format('{}', operator_key) AS source_venue_id, trim(trading_name, ' ') AS venue_name, vertical,
       iso_country AS country, iso_currency AS currency, tz,
       MAP {'true': true, 'false': false}[lower(trim(is_sandbox, ' '))] AS is_test
FROM operators LEFT JOIN operator_zones USING (operator_key)
UNION ALL
SELECT md5(format('apex|site|{}', site_no)), 'apex', format('{}', site_no), trim(site_title, ' '), 'Go-karting',
       iso_country, iso_currency, tz, is_training = '1'
FROM sites LEFT JOIN site_zones USING (site_no)
