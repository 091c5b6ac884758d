-- Sites whose zone is an IANA name.
SELECT site_no, olson_tz AS tz
FROM sites
WHERE olson_tz IN (SELECT name FROM zone_names)
