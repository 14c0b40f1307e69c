SELECT invoice_no, strftime(invoice_date, '%Y%m%d')::INT AS date_key,
       md5(coalesce(stock_code, '<null>')) AS product_key,
       coalesce(md5(customer_id::VARCHAR), 'UNKNOWN') AS customer_key,
       invoice_date, transaction_type, quantity, unit_price, revenue
FROM ${stage_invoice_lines}
