WITH span AS (SELECT min(rate_date) AS first_day, max(rate_date) AS last_day FROM stage_fx_rates),
days AS (SELECT first_day + CAST(unnest(range(last_day - first_day + 1)) AS INTEGER) AS rate_date FROM span),
known AS (
    SELECT rate_date AS published_on, currency, usd_per_unit FROM stage_fx_rates WHERE currency <> 'USD'
    UNION ALL SELECT rate_date, 'USD', CAST(1 AS DECIMAL(18, 6)) FROM days
),
wanted AS (SELECT rate_date, unnest((SELECT list(DISTINCT currency) FROM known)) AS currency FROM days)
SELECT rate_date, wanted.currency, usd_per_unit, published_on, published_on < rate_date AS is_carried_forward
FROM wanted
ASOF LEFT JOIN known ON known.currency = wanted.currency AND rate_date >= published_on
