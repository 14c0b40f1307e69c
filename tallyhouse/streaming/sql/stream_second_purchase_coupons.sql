WITH sold AS ${customer_sale_lines},
entries AS (
    SELECT customer_id, first(invoice_no ORDER BY invoice_ts, invoice_no) AS first_invoice,
           min(invoice_date) AS first_date, first_date + 3 AS send_from, first_date + 7 AS send_until
    FROM sold GROUP BY customer_id
)
FROM entries
WHERE send_from <= (SELECT max(invoicedate)::DATE FROM invoice_lines)
  AND NOT EXISTS (FROM sold WHERE sold.customer_id = entries.customer_id
                              AND invoice_date > first_date AND invoice_date <= send_from)
