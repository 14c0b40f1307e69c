SELECT invoice_date, transaction_type, count(*) AS line_count, count(DISTINCT invoice_no) AS invoices,
       sum(coalesce(revenue, 0)) AS revenue
FROM ${stage_invoice_lines}
GROUP BY ALL
