SELECT invoice_no, revision, count(*) AS line_count, min(invoice_ts) AS invoice_ts, max(sent_at) AS last_sent_at,
       coalesce(sum(revenue) FILTER (transaction_type IN ('SALE', 'SHIPPING', 'CANCELLATION')), 0) AS net_revenue
FROM ${latest_revisions}
GROUP BY ALL
