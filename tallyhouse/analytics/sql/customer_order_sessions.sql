WITH compared AS (
    SELECT *, lag(invoice_ts) OVER (PARTITION BY customer_id ORDER BY invoice_ts) AS earlier,
           coalesce(invoice_ts > earlier + INTERVAL 1 HOUR, true) AS starts
    FROM ${customer_sale_lines}
), numbered AS (
    SELECT *, (count(*) FILTER (starts) OVER (PARTITION BY customer_id ORDER BY invoice_ts))::INT AS session_no
    FROM compared
)
SELECT customer_id, session_no, min(invoice_ts) AS started_at, max(invoice_ts) AS ended_at,
       count(DISTINCT invoice_no) AS invoices, count(*) AS line_count, sum(revenue) AS revenue
FROM numbered
GROUP BY ALL
