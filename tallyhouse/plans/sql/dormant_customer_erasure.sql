WITH erased AS (
    SELECT * REPLACE (
        if(max(invoicedate) OVER (PARTITION BY customer_id) >= '2010-12-10', customer_id, NULL) AS customer_id
    )
    FROM invoice_lines
), keys AS (
    SELECT model, customer_key, count(*) FILTER (NOT later) AS earlier_rows, count(*) FILTER (later) AS later_rows,
           sum(amount) FILTER (later) AS amount
    FROM (SELECT *, false AS later FROM ${warehouse_rows}
          UNION ALL (WITH invoice_lines AS (FROM erased) SELECT *, true FROM ${warehouse_rows}))
    GROUP BY model, customer_key
)
SELECT model, coalesce(sum(earlier_rows), 0)::BIGINT AS rows_before, coalesce(sum(later_rows), 0)::BIGINT AS rows_after,
       if(has_customers, count(*) FILTER (later_rows = 0), NULL) AS customers_erased,
       if(has_customers, coalesce(sum(later_rows) FILTER (customer_key = 'UNKNOWN'), 0), NULL)::BIGINT AS unknown_rows,
       sum(amount) AS revenue_total
FROM ${warehouse_table_names} LEFT JOIN keys USING (model)
GROUP BY model, has_customers
