WITH sizes AS (
    SELECT (SELECT count(*) FROM ${land_raw_sheets}) AS raw, count(*) AS lines,
           coalesce(max(invoice_date)::DATE - min(invoice_date)::DATE + 1, 0) + count(DISTINCT stock_code)
               + count(DISTINCT [customer_id, country]) FILTER (customer_id IS NOT NULL) + 1 AS members
    FROM ${accepted_sheet_lines}
)
SELECT unnest(['extract', 'transform', 'build_dimensions', 'build_fact', 'load', 'validate']) AS stage,
       unnest([1, 1, 1, 2, 2, 2]) AS finished_in_run,
       unnest([raw, lines, members, lines, lines + members, lines]) AS row_count
FROM sizes
