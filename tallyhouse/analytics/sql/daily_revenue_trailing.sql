WITH sold AS (SELECT invoice_date, customer_id, sum(revenue) AS amount FROM ${sale_lines} GROUP BY ALL),
days AS (
    SELECT first_day + unnest(range(last_day - first_day + 1))::INT AS full_date
    FROM (SELECT min(invoice_date) AS first_day, max(invoice_date) AS last_day FROM sold)
)
SELECT full_date, coalesce(sum(amount) FILTER (invoice_date = full_date), 0) AS revenue,
       coalesce(sum(amount) FILTER (invoice_date > full_date - 7), 0) AS revenue_7d,
       coalesce(sum(amount), 0) AS revenue_28d, count(DISTINCT customer_id) AS customers_28d
FROM days LEFT JOIN sold ON invoice_date BETWEEN full_date - 27 AND full_date
GROUP BY full_date
