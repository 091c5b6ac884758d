SELECT movement_key, reservation_key, payment_type,
       CAST(TRY_CAST(moved_value AS DECIMAL(12, 2)) * coalesce(sign, -1) AS DECIMAL(12, 2)) AS amount,
       iso_currency AS currency, lower(rail) AS method, memo,
       TRY_CAST(trim(moved_ts) AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS paid_at_utc, landed_at
FROM money_movements
LEFT JOIN (VALUES ('IN', 'collection', 1), ('OUT', 'refund', -1)) meanings(direction, payment_type, sign)
        USING (direction)
