FROM ${sale_lines}
WHERE customer_id IS NOT NULL
