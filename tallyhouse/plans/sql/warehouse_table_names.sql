FROM (VALUES ('dim_date', false), ('dim_product', false), ('dim_customer', true), ('fct_sales', true),
             ('mart_sales', true), ('mart_monthly_revenue', false), ('mart_rfm', true),
             ('mart_cohort_retention', false)) AS t(model, has_customers)
