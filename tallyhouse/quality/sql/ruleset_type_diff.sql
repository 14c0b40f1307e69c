WITH typed AS (WITH source_lines AS (FROM invoice_lines) FROM ${legacy_typed_source})
SELECT transaction_type AS current_type, legacy_type, count(*) AS line_count,
       count(DISTINCT invoice_no) AS invoices, sum(coalesce(revenue, 0)) AS revenue
FROM (WITH source_lines AS (FROM typed) FROM ${staged_source})
GROUP BY ALL
