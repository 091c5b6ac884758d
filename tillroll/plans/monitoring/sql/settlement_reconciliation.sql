WITH loaded AS (
    SELECT batch_id, b.site_no, CAST(TRY_CAST(trim(closed_local) AS TIMESTAMP) AS DATE) AS business_date,
           TRY_CAST(declared_value AS DECIMAL(12, 2)) AS declared, count(settle_no) AS covered,
           coalesce(sum(amount), 0) AS total
    FROM settlement_batches b
    LEFT JOIN stage_settlements s ON s.site_no = b.site_no AND settle_no BETWEEN first_settle_no AND last_settle_no
    GROUP BY ALL
)
SELECT site_no, business_date, count(*) AS batches,
       count(*) FILTER (declared IS DISTINCT FROM total) AS mismatched_batches,
       CAST(sum(covered) AS BIGINT) AS settlement_rows, coalesce(sum(declared), 0) AS declared_total,
       sum(total) AS loaded_total, loaded_total - declared_total AS difference
FROM loaded
GROUP BY site_no, business_date
