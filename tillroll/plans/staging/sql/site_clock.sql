-- Every wall-clock time that a site wrote down, read with its zone's offset of the day before and of the day after.
WITH written AS (
    SELECT site_no, unnest([opened_local, session_local, withdrawn_local]) AS text FROM tickets
    UNION SELECT site_no, settle_local FROM settlements
    UNION SELECT site_no, joined_local FROM site_profiles
),
zoned AS (
    SELECT site_no, text, tz, TRY_CAST(trim(text) AS TIMESTAMP) AS local_time,
           local_time - INTERVAL 1 DAY AS eve, local_time + INTERVAL 1 DAY AS morrow
    FROM written JOIN site_zones USING (site_no)
),
readings AS (
    SELECT site_no, text, local_time,
           local_time - (eve AT TIME ZONE 'UTC' AT TIME ZONE tz - eve) AS by_old_offset,
           local_time - (morrow AT TIME ZONE 'UTC' AT TIME ZONE tz - morrow) AS by_new_offset,
           by_old_offset AT TIME ZONE 'UTC' AT TIME ZONE tz = local_time AS old_fits,
           by_new_offset AT TIME ZONE 'UTC' AT TIME ZONE tz = local_time AS new_fits
    FROM zoned
)
SELECT *, IF(new_fits AND NOT old_fits, by_new_offset, by_old_offset) AS utc_time
FROM readings
