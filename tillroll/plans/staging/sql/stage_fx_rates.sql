SELECT rate_date, currency, rate AS usd_per_unit, landed_at
FROM rate_statements
QUALIFY row_number() OVER (PARTITION BY rate_date, currency ORDER BY landed_at DESC, rate DESC) = 1
