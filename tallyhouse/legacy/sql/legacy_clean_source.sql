-- The legacy rules, applied to a relation named source_lines.
SELECT invoice AS invoice_no,
       stockcode AS stock_code,
       nullif(nullif(nullif(regexp_replace(description, '\A[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+\z', '', 'g'),
                            ''), 'nan'), 'None') AS description,
       quantity,
       invoicedate AS invoice_date,
       price::VARCHAR::DECIMAL(18, 9) AS unit_price,
       customer_id::BIGINT::VARCHAR AS customer_id,
       country,
       legacy_type AS transaction_type,
       round(quantity::DECIMAL(19, 0) * unit_price, 2)::DECIMAL(23, 2) AS revenue
FROM (SELECT DISTINCT * EXCLUDE (source_sheet) FROM ${legacy_typed_source})
