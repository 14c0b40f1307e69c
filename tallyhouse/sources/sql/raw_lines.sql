-- The raw table with NaN as null.
SELECT * REPLACE (if(isnan(price), NULL, price) AS price, if(isnan(customer_id), NULL, customer_id) AS customer_id)
FROM invoice_lines
