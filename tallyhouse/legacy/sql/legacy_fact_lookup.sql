SELECT strftime(invoice_date, '%Y%m%d')::INT AS date_key,
       (SELECT min(product_key) FROM product_register p WHERE p.stock_code = lines.stock_code) AS product_key,
       coalesce((SELECT min(customer_key) FROM customer_register c
                 WHERE c.customer_id = lines.customer_id AND c.country = lines.country), -1) AS customer_key,
       invoice_no, quantity, unit_price, revenue, transaction_type
FROM ${legacy_clean_lines} AS lines
