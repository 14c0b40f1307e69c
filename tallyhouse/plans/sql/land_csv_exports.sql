WITH judged AS ${judged_csv_lines}
SELECT file_name, line_no, 'landed' AS status, invoice, stockcode, description,
       try_cast(quantity AS BIGINT) AS quantity, try_cast(invoicedate AS TIMESTAMP) AS invoicedate,
       try_cast(price AS DOUBLE) AS price, try_cast(customer_id AS DOUBLE) AS customer_id, country
FROM judged WHERE reason IS NULL
UNION ALL BY NAME
SELECT file_name, line_no, 'rejected' AS status FROM judged WHERE reason IS NOT NULL
