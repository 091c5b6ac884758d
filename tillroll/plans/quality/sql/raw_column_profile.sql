WITH cells AS (
    SELECT 'patrons' AS tbl, column_name, value FROM patrons
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (patron_key, operator_key, landed_at))))
    UNION ALL SELECT 'site_profiles', column_name, value FROM site_profiles
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (site_no, profile_no, landed_at))))
    UNION ALL SELECT 'reservation_versions', column_name, value FROM reservation_versions
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (
            COLUMNS(* EXCLUDE (reservation_key, version_seq, operator_key, patron_key, landed_at))))
    UNION ALL SELECT 'tickets', column_name, value FROM tickets
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (
            COLUMNS(* EXCLUDE (site_no, ticket_no, profile_no, landed_at))))
    UNION ALL SELECT 'money_movements', column_name, value FROM money_movements
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (movement_key, reservation_key, landed_at))))
    UNION ALL SELECT 'settlements', column_name, value FROM settlements
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (site_no, settle_no, ticket_no, landed_at))))
),
counted AS (SELECT *, count(*) OVER (PARTITION BY tbl, column_name, value) AS uses FROM cells),
text_columns AS (
    SELECT table_name AS tbl, column_name
    FROM information_schema.columns
    WHERE data_type = 'VARCHAR'
      AND tbl IN ('patrons', 'site_profiles', 'reservation_versions', 'tickets', 'money_movements', 'settlements')
)
SELECT tbl, column_name, count(uses) AS n, count(uses) - count(value) AS null_values,
       count(*) FILTER (regexp_full_match(value, ' *')) AS blank_values,
       count(*) FILTER ((value LIKE ' %' OR value LIKE '% ') AND NOT regexp_full_match(value, ' *')) AS padded_values,
       count(DISTINCT value) AS distinct_values, CAST(max(length(value)) AS INTEGER) AS max_length,
       first(value ORDER BY uses DESC, value) FILTER (value IS NOT NULL) AS top_value,
       max(uses) FILTER (value IS NOT NULL) AS top_count
FROM text_columns LEFT JOIN counted USING (tbl, column_name)
GROUP BY ALL
