WITH lines AS (
    SELECT *, true AS was_stored, invoice_no NOT IN (SELECT invoice FROM invoice_feed) AS is_stored
    FROM ${stage_invoice_lines}
    UNION ALL BY NAME
    SELECT *, false AS was_stored, true AS is_stored FROM ${latest_revisions}
), months AS (
    SELECT strftime(invoice_date, '%Y-%m') AS year_month,
           coalesce(sum(revenue) FILTER (was_stored), 0) AS old_revenue,
           coalesce(sum(revenue) FILTER (is_stored), 0) AS revenue,
           bool_or(was_stored != is_stored) AS refreshed
    FROM lines WHERE transaction_type = 'SALE' GROUP BY ALL HAVING bool_or(is_stored)
)
SELECT * EXCLUDE (prev_month_revenue) FROM ${growth_of_months}
