SELECT customer_id, min(invoice_date) AS first_date, max(invoice_date) AS last_date,
       min(DATE '2011-12-10' - invoice_date)::INT AS recency_days, count(DISTINCT invoice_no) AS frequency,
       sum(revenue) AS monetary
FROM ${customer_sale_lines}
GROUP BY ALL
