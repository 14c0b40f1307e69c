SELECT message_id, revision, invoice_no, strftime(invoice_date, '%Y%m%d')::INT AS date_key,
       (SELECT min(product_key) FROM product_register p WHERE p.stock_code = messages.stock_code) AS product_key,
       customer_id, transaction_type, quantity, revenue
FROM ${feed_messages} AS messages
