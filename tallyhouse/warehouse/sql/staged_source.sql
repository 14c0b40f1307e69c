-- The current rules, applied to a relation named source_lines. Further columns pass through.
SELECT invoice AS invoice_no,
       stockcode AS stock_code,
       regexp_replace(description, '\A[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+\z', '', 'g') AS description,
       quantity,
       invoicedate AS invoice_ts,
       invoicedate::DATE AS invoice_date,
       if(isnan(price), NULL, price)::VARCHAR::DECIMAL(18, 9) AS unit_price,
       if(isnan(customer_id), NULL, customer_id)::BIGINT AS customer_id,
       regexp_replace(country, '\A[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+\z', '', 'g') AS country,
       * EXCLUDE (invoice, stockcode, description, quantity, invoicedate, price, customer_id, country),
       round(quantity::DECIMAL(19, 0) * unit_price, 2)::DECIMAL(23, 2) AS revenue,
       CASE WHEN invoice[1] IN ('C', 'c') THEN 'CANCELLATION'
            WHEN invoice[1] IN ('A', 'a') THEN 'ADJUSTMENT'
            WHEN stockcode IN ('POST', 'DOT', 'C2') THEN 'SHIPPING'
            WHEN quantity < 0 THEN 'WRITE_OFF'
            ELSE 'SALE' END AS transaction_type
FROM source_lines
