SELECT source_sheet, column_name, count(*) AS row_count, count(*) FILTER (missing) AS null_count,
       min(invoicedate) AS first_time, max(invoicedate) AS last_time
FROM (SELECT source_sheet, invoicedate,
             unnest(['invoice', 'stockcode', 'description', 'quantity', 'invoicedate', 'price', 'customer_id',
                     'country']) AS column_name,
             unnest([invoice IS NULL, stockcode IS NULL, description IS NULL, quantity IS NULL,
                     invoicedate IS NULL, price IS NULL, customer_id IS NULL, country IS NULL]) AS missing
      FROM ${raw_lines})
GROUP BY ALL
