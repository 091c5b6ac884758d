WITH steps AS (
    SELECT v AS new, lag(v) OVER (PARTITION BY reservation_key ORDER BY version_seq, landed_at) AS old
    FROM stage_booking_versions v
)
SELECT new.reservation_key, new.version_seq, new.landed_at, new.operator_key, new.valid_from_utc,
       coalesce(list_aggregate(
           [name
            FOR name IN ['activity_start_utc', 'is_cancelled', 'party_size', 'patron_key', 'price_gross', 'product']
            IF json_extract(to_json(new), name) != json_extract(to_json(old), name)],
           'string_agg', ','), 'none') AS changes,
       CAST(new.party_size AS BIGINT) - old.party_size AS party_change,
       CAST(new.price_gross - old.price_gross AS DECIMAL(18, 2)) AS price_change,
       date_sub('second', old.activity_start_utc, new.activity_start_utc) AS moved_seconds
FROM steps
WHERE old.reservation_key IS NOT NULL
