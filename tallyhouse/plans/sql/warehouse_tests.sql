WITH staged AS ${stage_invoice_lines}, fact AS ${fct_sales}, products AS ${dim_product},
declared(model, column_name, tests) AS (VALUES
    ('stage_invoice_lines', 'invoice_no', ['not_null']),
    ('stage_invoice_lines', 'quantity', ['not_null']),
    ('stage_invoice_lines', 'revenue', ['not_null']),
    ('stage_invoice_lines', 'transaction_type', ['not_null', 'accepted_values']),
    ('dim_date', 'date_key', ['not_null', 'unique']),
    ('dim_product', 'product_key', ['not_null', 'unique']),
    ('dim_product', 'stock_code', ['not_null']),
    ('dim_customer', 'customer_key', ['not_null', 'unique']),
    ('fct_sales', 'date_key', ['not_null', 'relationships']),
    ('fct_sales', 'product_key', ['not_null', 'relationships']),
    ('fct_sales', 'customer_key', ['not_null', 'relationships']),
    ('fct_sales', 'transaction_type', ['accepted_values']),
    ('mart_monthly_revenue', 'year_month', ['not_null', 'unique']),
    ('mart_rfm', 'customer_key', ['not_null', 'unique'])
), cells(model, column_name, cell) AS (
    SELECT 'stage_invoice_lines', unnest(['invoice_no', 'quantity', 'revenue', 'transaction_type']),
           unnest([invoice_no, quantity::VARCHAR, revenue::VARCHAR, transaction_type]) FROM staged
    UNION ALL
    SELECT 'fct_sales', unnest(['date_key', 'product_key', 'customer_key', 'transaction_type']),
           unnest([date_key::VARCHAR, product_key, customer_key, transaction_type]) FROM fact
    UNION ALL SELECT 'dim_date', 'date_key', strftime(DATE '2009-12-01' + range::INT, '%Y%m%d') FROM range(761)
    UNION ALL SELECT 'dim_product', 'product_key', product_key FROM products
    UNION ALL SELECT 'dim_product', 'stock_code', stock_code FROM products
    UNION ALL SELECT 'dim_customer', 'customer_key', customer_key FROM ${dim_customer}
    UNION ALL SELECT 'mart_monthly_revenue', 'year_month', year_month FROM ${mart_monthly_revenue}
    UNION ALL SELECT 'mart_rfm', 'customer_key', customer_key FROM ${mart_rfm}
), counted AS (
    SELECT model, column_name, cell, count(*) AS uses,
           bool_or(model LIKE 'dim%') OVER (PARTITION BY column_name, cell) AS in_dimension
    FROM cells GROUP BY model, column_name, cell
), outcomes AS (
    SELECT model, column_name, test, sum(CASE
               WHEN cell IS NULL THEN if(test = 'not_null', coalesce(uses, 0), 0)
               WHEN test = 'unique' AND uses > 1 THEN 1
               WHEN test = 'relationships' AND NOT in_dimension THEN uses
               WHEN test = 'accepted_values'
                    AND cell NOT IN ('SALE', 'SHIPPING', 'CANCELLATION', 'ADJUSTMENT', 'WRITE_OFF') THEN 1
               ELSE 0 END)::BIGINT AS failures
    FROM (SELECT model, column_name, unnest(tests) AS test FROM declared)
    LEFT JOIN counted USING (model, column_name)
    GROUP BY model, column_name, test
    UNION ALL
    SELECT 'fct_sales', '*', 'row_count', ((SELECT count(*) FROM fact) != (SELECT count(*) FROM staged))::BIGINT
)
SELECT *, failures = 0 AS passed FROM outcomes
