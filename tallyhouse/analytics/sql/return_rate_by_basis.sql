WITH years AS (
    SELECT year(invoice_date)::INT AS year, transaction_type, coalesce(sum(revenue), 0)::DOUBLE AS revenue,
           coalesce(sum(quantity), 0)::DOUBLE AS units, count(DISTINCT invoice_no) AS invoices
    FROM ${stage_invoice_lines}
    GROUP BY ALL
)
SELECT year, coalesce(sold.invoices, 0) AS sale_orders, coalesce(back.invoices, 0) AS cancellations,
       coalesce(back.invoices, 0) / sold.invoices AS rate_by_orders,
       -coalesce(back.units, 0) / nullif(sold.units, 0) AS rate_by_units,
       -coalesce(back.revenue, 0) / nullif(sold.revenue, 0) AS rate_by_revenue
FROM (FROM years WHERE transaction_type = 'SALE') AS sold
FULL JOIN (FROM years WHERE transaction_type = 'CANCELLATION') AS back USING (year)
