-- Every readable dollar rate, restatements included.
SELECT TRY_CAST(trim(as_of) AS DATE) AS rate_date, base_ccy AS currency,
       TRY_CAST(usd_per_unit AS DECIMAL(18, 6)) AS rate, landed_at
FROM rates_daily
WHERE quote_ccy = 'USD' AND rate_date IS NOT NULL AND currency IS NOT NULL AND rate IS NOT NULL
