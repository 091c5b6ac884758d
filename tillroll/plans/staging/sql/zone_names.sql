-- ICU also lists three-letter abbreviations and SystemV names, which are not IANA zones.
SELECT name
FROM pg_timezone_names()
WHERE name NOT LIKE 'SystemV/%'
  AND (length(name) <> 3
       OR name IN ('CET', 'EET', 'EST', 'GMT', 'HST', 'MET', 'MST', 'PRC', 'ROK', 'UCT', 'UTC', 'WET'))
