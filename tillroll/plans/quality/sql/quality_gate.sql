WITH tally AS (
    SELECT count(*) FILTER (status = 'FAIL') AS failed_checks, count(*) FILTER (status = 'note') AS warnings,
           string_agg(check_name, '; ' ORDER BY check_name) FILTER (status = 'FAIL') AS names
    FROM quality_report
)
SELECT failed_checks = 0 AS passed, failed_checks, warnings,
       coalesce('Data quality checks failed: ' || names, 'all error-level checks passed') AS dq_status
FROM tally
