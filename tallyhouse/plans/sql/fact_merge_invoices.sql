SELECT invoice_no, revision, stock_code, invoice_date, customer_id, quantity, transaction_type, revenue
FROM (SELECT *, 0 AS revision FROM ${stage_invoice_lines} WHERE invoice_no NOT IN (SELECT invoice FROM invoice_feed)
      UNION ALL BY NAME
      FROM ${latest_revisions})
