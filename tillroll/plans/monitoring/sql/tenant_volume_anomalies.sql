WITH daily AS (
    SELECT tbl, venue_no, CAST(landed_at AS DATE) AS load_date, count(*) AS landed
    FROM tenant_landings
    WHERE tbl NOT IN ('patrons', 'site_profiles')
    GROUP BY ALL
),
spans AS (SELECT tbl, venue_no, min(load_date) AS began, max(max(load_date)) OVER () AS ended FROM daily GROUP BY 1, 2),
days AS (
    SELECT tbl, venue_no, began, began + CAST(unnest(range(ended - began + 1)) AS INTEGER) AS load_date FROM spans
),
series AS (SELECT *, coalesce(landed, 0) AS n FROM days LEFT JOIN daily USING (tbl, venue_no, load_date)),
compared AS (
    SELECT *, (lag(n, 7) OVER w + lag(n, 14) OVER w + lag(n, 21) OVER w + lag(n, 28) OVER w) / 4 AS usual
    FROM series
    WINDOW w AS (PARTITION BY tbl, venue_no ORDER BY load_date)
)
SELECT tbl, venue_no, load_date, n, usual,
       IF(n >= 10 AND n > 3 * usual, 'spike', IF(usual >= 5 AND usual > 3 * n, 'drop', 'normal')) AS status
FROM compared
WHERE n + usual > 0
