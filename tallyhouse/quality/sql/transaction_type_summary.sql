SELECT transaction_type, count(*) AS line_count, count(*) - count(customer_id) AS guest_lines,
       count(DISTINCT invoice_no) AS invoices, sum(coalesce(quantity, 0))::BIGINT AS units,
       sum(coalesce(revenue, 0)) AS revenue,
       transaction_type IN ('SALE', 'SHIPPING', 'CANCELLATION') AS in_net_revenue
FROM ${stage_invoice_lines}
GROUP BY transaction_type
