-- HMAC-SHA256 under the example secret, spelled out with its two padded keys.
WITH secret AS (SELECT list_resize([ascii(c) FOR c IN string_split('example-key', '')], 64, 0) AS bytes),
pads AS (
    SELECT unhex(array_to_string([format('{:02x}', xor(b, 54)) FOR b IN bytes], '')) AS inner_pad,
           unhex(array_to_string([format('{:02x}', xor(b, 92)) FOR b IN bytes], '')) AS outer_pad
    FROM secret
)
SELECT customer_key, platform, venue_key,
       sha256((SELECT outer_pad FROM pads) || unhex(sha256((SELECT inner_pad FROM pads) || encode(email))))
           AS match_key,
       IF(first_name != '', first_name[1] || '***', NULL) AS first_name_masked,
       IF(last_name != '', last_name[1] || '***', NULL) AS last_name_masked
FROM dim_customer
