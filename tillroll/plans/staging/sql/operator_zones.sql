-- Operators whose zone is an IANA name.
SELECT operator_key, tz_name AS tz
FROM operators
WHERE tz_name IN (SELECT name FROM zone_names)
