SELECT coalesce(sum(revenue) FILTER (net), 0) AS net_revenue,
       count(DISTINCT customer_id) AS customers,
       count(DISTINCT invoice_no) FILTER (net) AS order_count,
       -coalesce(sum(revenue) FILTER (transaction_type = 'CANCELLATION'), 0)::DOUBLE
           / nullif(sum(revenue) FILTER (transaction_type = 'SALE'), 0) AS return_rate,
       net_revenue::DOUBLE / nullif(order_count, 0) AS avg_order_value
FROM (SELECT *, transaction_type IN ('SALE', 'SHIPPING', 'CANCELLATION') AS net FROM ${stage_invoice_lines})
