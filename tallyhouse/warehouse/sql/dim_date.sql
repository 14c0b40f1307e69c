WITH span AS (SELECT min(invoicedate)::DATE AS first_day, max(invoicedate)::DATE AS last_day FROM invoice_lines),
days AS (SELECT first_day + unnest(range(last_day - first_day + 1))::INT AS d FROM span)
SELECT strftime(d, '%Y%m%d')::INT AS date_key, d AS full_date,
       year(d)::INT AS year, quarter(d)::INT AS quarter, month(d)::INT AS month, monthname(d) AS month_name,
       day(d)::INT AS day_of_month, isodow(d)::INT AS day_of_week, dayname(d) AS day_name,
       isodow(d) > 5 AS is_weekend, weekofyear(d)::INT AS week_of_year
FROM days
