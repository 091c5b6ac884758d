WITH span AS (SELECT min(activity_date_local) AS first_day, max(activity_date_local) AS last_day FROM fct_booking),
days AS (SELECT first_day + CAST(unnest(range(last_day - first_day + 1)) AS INTEGER) AS d FROM span)
SELECT d AS calendar_date, CAST(year(d) AS INTEGER) AS calendar_year, CAST(quarter(d) AS INTEGER) AS calendar_quarter,
       strftime(d, '%Y-%m') AS month, CAST(isoyear(d) AS INTEGER) AS iso_year, CAST(week(d) AS INTEGER) AS iso_week,
       CAST(isodow(d) AS INTEGER) AS iso_weekday, isodow(d) > 5 AS is_weekend,
       d IN (SELECT rate_date FROM stage_fx_rates) AS is_rate_day,
       (SELECT count(*) FROM fct_booking WHERE activity_date_local = d) AS bookings
FROM days
