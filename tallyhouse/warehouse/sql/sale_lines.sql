-- Sale lines with a missing revenue as 0.
SELECT * REPLACE (coalesce(revenue, 0) AS revenue), date_trunc('month', invoice_date)::DATE AS month_start
FROM ${stage_invoice_lines}
WHERE transaction_type = 'SALE'
