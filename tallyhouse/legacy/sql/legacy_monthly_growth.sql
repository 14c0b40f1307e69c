WITH months AS (
    SELECT strftime(invoice_date, '%Y-%m') AS year_month, year(invoice_date)::INT AS year,
           month(invoice_date)::INT AS month, sum(coalesce(revenue, 0)) AS revenue
    FROM ${legacy_clean_lines}
    WHERE transaction_type = 'SALE'
    GROUP BY ALL
)
FROM ${growth_of_months}
