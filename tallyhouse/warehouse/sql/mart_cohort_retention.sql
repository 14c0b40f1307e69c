WITH purchases AS (SELECT customer_id AS customer, month_start FROM ${customer_sale_lines})
FROM ${retention_of_purchases}
