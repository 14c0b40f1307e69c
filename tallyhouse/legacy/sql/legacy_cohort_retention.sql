WITH purchases AS (
    SELECT [customer_id, country] AS customer, date_trunc('month', invoice_date)::DATE AS month_start
    FROM ${legacy_clean_lines}
    WHERE transaction_type = 'SALE' AND customer_id IS NOT NULL
)
FROM ${retention_of_purchases}
