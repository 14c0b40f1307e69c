WITH clean AS ${accepted_sheet_lines}
SELECT strftime(invoice_date, '%Y%m%d')::INT AS date_key, product_key, stock_code, products.description,
       is_product, customer_key, customers.customer_id, customers.country, invoice_no, quantity::INT AS quantity,
       round(unit_price, 2)::DECIMAL(10, 2) AS unit_price, revenue::DECIMAL(12, 2) AS revenue, transaction_type
FROM clean
JOIN ${numbered_products} AS products USING (stock_code)
JOIN ${numbered_customers} AS customers
  ON customers.customer_id = coalesce(clean.customer_id, 'UNKNOWN')
 AND customers.country = if(clean.customer_id IS NULL, 'Unknown', clean.country)
