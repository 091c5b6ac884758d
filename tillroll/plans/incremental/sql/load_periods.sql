-- The landing times that each load covers, from its start up to but not including its end.
SELECT *
FROM (VALUES (1, TIMESTAMP '-infinity', TIMESTAMP '2025-12-01'),
             (2, TIMESTAMP '2025-12-01', TIMESTAMP '2026-01-01'),
             (3, TIMESTAMP '2026-01-01', TIMESTAMP 'infinity')) periods(load_no, load_start, load_end)
