SELECT invoice_no, min(invoice_ts) AS invoice_ts, min(customer_id) AS customer_id, count(*) AS line_count,
       count(DISTINCT stock_code) AS distinct_codes,
       coalesce(sum(revenue) FILTER (transaction_type = 'SALE'), 0) AS sale_revenue,
       coalesce(sum(revenue) FILTER (transaction_type = 'SHIPPING'), 0) AS shipping_revenue,
       coalesce(sum(revenue) FILTER (transaction_type = 'CANCELLATION'), 0) AS cancelled_revenue,
       sale_revenue + shipping_revenue + cancelled_revenue AS net_revenue
FROM ${stage_invoice_lines}
GROUP BY invoice_no
