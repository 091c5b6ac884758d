WITH first_pull AS (
    SELECT operator_key, valid_from_utc, landed_at, landed_at < TIMESTAMP '2025-12-01' AS took_1,
           max(IF(landed_at < TIMESTAMP '2025-12-01', valid_from_utc, NULL)) OVER (PARTITION BY operator_key) AS mark_1
    FROM stage_booking_versions
),
second_pull AS (
    SELECT *, landed_at < TIMESTAMP '2026-01-01' AND coalesce(valid_from_utc >= mark_1 - INTERVAL 72 HOUR, true)
               AS took_2
    FROM first_pull
),
marked AS (
    SELECT *, max(IF(took_1 OR took_2, valid_from_utc, NULL)) OVER (PARTITION BY operator_key) AS mark_2
    FROM second_pull
),
third_pull AS (
    SELECT *, len([t FOR t IN [took_1, took_2, coalesce(valid_from_utc >= mark_2 - INTERVAL 72 HOUR, true)] IF t])
               AS takings
    FROM marked
)
SELECT operator_key, max(valid_from_utc) FILTER (takings > 0) AS watermark,
       count(*) FILTER (takings > 0) AS rows_loaded,
       CAST(sum(greatest(takings - 1, 0)) AS BIGINT) AS rows_reread, count(*) FILTER (takings = 0) AS rows_missed
FROM third_pull
GROUP BY operator_key
