WITH years AS (
    SELECT year(invoice_date)::INT AS year,
           coalesce(sum(revenue) FILTER (transaction_type = 'SALE'), 0) AS sale_revenue,
           -coalesce(sum(revenue) FILTER (transaction_type = 'CANCELLATION'), 0) AS returned_revenue,
           returned_revenue::DOUBLE / nullif(sale_revenue, 0) AS return_rate
    FROM ${stage_invoice_lines}
    WHERE transaction_type IN ('SALE', 'CANCELLATION')
    GROUP BY 1
)
SELECT years.*, earlier.return_rate AS prev_year_rate
FROM years LEFT JOIN years AS earlier ON earlier.year = years.year - 1
