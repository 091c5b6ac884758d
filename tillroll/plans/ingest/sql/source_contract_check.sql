WITH readings(tbl, venue_no, landed_at, given, readable) AS (
    SELECT 'reservation_versions', operator_key, landed_at, to_json(r),
           to_json({session_start_ts: TRY_CAST(trim(session_start_ts) AS TIMESTAMPTZ),
                    booked_ts: TRY_CAST(trim(booked_ts) AS TIMESTAMPTZ),
                    valid_from_ts: TRY_CAST(trim(valid_from_ts) AS TIMESTAMPTZ),
                    party_size: TRY_CAST(party_size AS INTEGER),
                    price_net: TRY_CAST(price_net AS DECIMAL(12, 2)),
                    price_tax: TRY_CAST(price_tax AS DECIMAL(12, 2))})
    FROM reservation_versions r
    UNION ALL
    SELECT 'tickets', site_no, landed_at, to_json(t),
           to_json({opened_local: TRY_CAST(trim(opened_local) AS TIMESTAMP),
                    session_local: TRY_CAST(trim(session_local) AS TIMESTAMP),
                    withdrawn_local: TRY_CAST(trim(withdrawn_local) AS TIMESTAMP),
                    head_count: TRY_CAST(head_count AS INTEGER),
                    gross_minor: TRY_CAST(gross_minor AS BIGINT)})
    FROM tickets t
    UNION ALL
    SELECT 'settlements', site_no, landed_at, to_json(s),
           to_json({settle_local: TRY_CAST(trim(settle_local) AS TIMESTAMP),
                    settle_value: TRY_CAST(settle_value AS DECIMAL(12, 2))})
    FROM settlements s
),
faults AS (
    SELECT *, [name FOR name IN json_keys(readable) IF (given ->> name) IS NOT NULL AND (readable ->> name) IS NULL]
               AS bad
    FROM readings
),
assessed AS (SELECT *, bool_or(bad != []) OVER (PARTITION BY tbl, venue_no, landed_at) AS rejected FROM faults)
SELECT tbl, venue_no, count(DISTINCT landed_at) AS deliveries,
       count(DISTINCT landed_at) FILTER (rejected) AS rejected_deliveries, count(*) FILTER (bad != []) AS bad_rows,
       count(*) FILTER (NOT rejected) AS accepted_rows, count(*) FILTER (rejected) AS rejected_rows,
       list_aggregate(list_sort(list_distinct(flatten(list(bad)))), 'string_agg', ',') AS bad_columns,
       min(landed_at) FILTER (rejected) AS first_rejected_at
FROM assessed
GROUP BY tbl, venue_no
