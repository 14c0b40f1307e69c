SELECT 'stage_invoice_lines' AS model, 'view' AS stored_as, count(*) AS row_count, sum(revenue) AS revenue_total
FROM ${stage_invoice_lines}
UNION ALL SELECT 'dim_date', 'table', DATE '2011-12-31' - DATE '2009-12-01' + 1, NULL
UNION ALL SELECT 'dim_product', 'table', count(*), NULL FROM ${dim_product}
UNION ALL SELECT 'dim_customer', 'table', count(*), NULL FROM ${dim_customer}
UNION ALL SELECT 'fct_sales', 'table', count(*), sum(revenue) FROM ${fct_sales}
UNION ALL SELECT 'mart_sales', 'table', count(*), sum(revenue) FROM ${mart_sales}
UNION ALL SELECT 'mart_monthly_revenue', 'table', count(*), sum(revenue) FROM ${mart_monthly_revenue}
UNION ALL SELECT 'mart_rfm', 'table', count(*), sum(monetary) FROM ${mart_rfm}
UNION ALL SELECT 'mart_cohort_retention', 'table', count(*), NULL FROM ${mart_cohort_retention}
