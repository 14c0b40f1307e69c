SELECT returns.invoice_no, returns.stock_code, returns.customer_id, quantity, invoice_ts AS cancelled_at,
       sale_invoice, sold_at, (invoice_date - sold_at::DATE)::INT AS days_to_cancel
FROM (FROM ${stage_invoice_lines} WHERE transaction_type = 'CANCELLATION') AS returns
ASOF LEFT JOIN (SELECT customer_id, stock_code, invoice_ts AS sold_at, max(invoice_no) AS sale_invoice
                FROM ${sale_lines} GROUP BY ALL) AS sold
  ON sold.customer_id = returns.customer_id AND sold.stock_code = returns.stock_code AND invoice_ts >= sold_at
