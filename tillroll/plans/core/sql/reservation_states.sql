-- Each reservation's newest version, with the values that are taken over all its versions.
SELECT * REPLACE (min(booked_at_utc) OVER whole AS booked_at_utc, min(booked_at_local) OVER whole AS booked_at_local),
       min(IF(is_cancelled, valid_from_utc, NULL)) OVER whole AS cancelled_at_utc,
       min(IF(is_cancelled, valid_from_local, NULL)) OVER whole AS cancelled_at_local,
       count(*) OVER whole AS version_count
FROM stage_booking_versions
WINDOW whole AS (PARTITION BY reservation_key)
QUALIFY row_number() OVER (PARTITION BY reservation_key ORDER BY version_seq DESC, landed_at DESC) = 1
