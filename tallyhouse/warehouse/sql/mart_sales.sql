SELECT invoice_no, invoice_date, year(invoice_date)::INT AS year, month(invoice_date)::INT AS month,
       monthname(invoice_date) AS month_name, dayname(invoice_date) AS day_name,
       isodow(invoice_date) > 5 AS is_weekend, stock_code, products.description,
       lines.customer_id, customers.country, customer_key, transaction_type, quantity, unit_price, revenue
FROM ${stage_invoice_lines} AS lines
JOIN ${dim_product} AS products USING (stock_code)
JOIN ${dim_customer} AS customers ON lines.customer_id IS NOT DISTINCT FROM customers.customer_id
WHERE invoice_date BETWEEN '2009-12-01' AND '2011-12-31'
