SELECT invoice, stockcode, count(*) AS line_count,
       count(DISTINCT (description, quantity, invoicedate, price, customer_id, country)) AS distinct_lines,
       distinct_lines > 1 AS conflicting
FROM ${raw_lines}
WHERE stockcode IS NOT NULL
GROUP BY invoice, stockcode
HAVING line_count > 1
