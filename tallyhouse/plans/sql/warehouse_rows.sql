-- Every row of the eight tables of a full build, as text, with its customer key and money where it has them.
SELECT 'dim_date' AS model, range::VARCHAR AS content, NULL::VARCHAR AS customer_key, NULL::DECIMAL(38, 2) AS amount
FROM range(DATE '2011-12-31' - DATE '2009-12-01' + 1)
UNION ALL SELECT 'dim_product', t::VARCHAR, NULL, NULL FROM ${dim_product} AS t
UNION ALL SELECT 'dim_customer', t::VARCHAR, customer_key, NULL FROM ${dim_customer} AS t
UNION ALL SELECT 'fct_sales', t::VARCHAR, customer_key, revenue FROM ${fct_sales} AS t
UNION ALL SELECT 'mart_sales', t::VARCHAR, customer_key, revenue FROM ${mart_sales} AS t
UNION ALL SELECT 'mart_monthly_revenue', t::VARCHAR, NULL, revenue FROM ${mart_monthly_revenue} AS t
UNION ALL SELECT 'mart_rfm', t::VARCHAR, customer_key, monetary FROM ${mart_rfm} AS t
UNION ALL SELECT 'mart_cohort_retention', t::VARCHAR, NULL, NULL FROM ${mart_cohort_retention} AS t
