SELECT strftime(invoice_date, '%Y-%m') AS year_month,
       count(*) AS fact_lines,
       count(*) FILTER (NOT dated) AS outside_calendar,
       count(*) FILTER (dated AND stock_code IS NULL) AS without_product,
       count(stock_code) FILTER (dated) AS mart_lines,
       coalesce(sum(revenue), 0) AS fact_revenue,
       coalesce(sum(revenue) FILTER (dated AND stock_code IS NOT NULL), 0) AS mart_revenue,
       coalesce(sum(revenue) FILTER (sold), 0) AS sale_revenue,
       coalesce(sum(revenue) FILTER (sold AND customer_id IS NULL), 0) AS guest_revenue,
       coalesce(sum(revenue) FILTER (sold AND customer_id IS NOT NULL), 0) AS customer_revenue
FROM (SELECT *, invoice_date BETWEEN '2009-12-01' AND '2011-12-31' AS dated, transaction_type = 'SALE' AS sold
      FROM ${stage_invoice_lines})
GROUP BY ALL
