WITH records(report, place, record) AS (
    SELECT 'monthly_takings_pivot', row_number() OVER (ORDER BY platform, venue_name NULLS LAST), to_json(r)
    FROM (SELECT CAST(COLUMNS(* EXCLUDE (position)) AS VARCHAR) FROM monthly_takings_pivot) r
    UNION ALL
    SELECT 'cancellation_rate', row_number() OVER (ORDER BY platform, lead_time), to_json(r) FROM cancellation_rate r
    UNION ALL
    SELECT 'busiest_hour', row_number() OVER (ORDER BY platform, venue_name NULLS LAST, r.busiest_hour), to_json(r)
    FROM busiest_hour r
    UNION ALL
    SELECT 'shared_customers', list_position(['people wh', 'booked at', 'booked on'], metric[:9]), to_json(r)
    FROM shared_customers r
)
SELECT report, CAST(place AS INTEGER) AS position,
       array_to_string([coalesce(field, '') FOR field IN json_extract_string(record, '$.*')], '|') AS field_values
FROM records
