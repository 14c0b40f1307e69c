WITH layers AS (
    SELECT 'current' AS layer, invoice_date, transaction_type, revenue FROM ${stage_invoice_lines}
    UNION ALL
    SELECT 'distinct', invoice_date, transaction_type, revenue
    FROM (WITH source_lines AS (SELECT DISTINCT * REPLACE ('' AS source_sheet) FROM ${raw_lines})
          FROM ${staged_source})
    UNION ALL
    SELECT 'legacy', invoice_date::DATE, transaction_type, revenue FROM ${legacy_clean_lines}
), months AS (
    SELECT strftime(invoice_date, '%Y-%m') AS year_month,
           count(*) FILTER (layer = 'current') - count(*) FILTER (layer = 'legacy') AS removed_lines,
           coalesce(sum(net) FILTER (layer = 'current'), 0) AS current_net,
           coalesce(sum(net) FILTER (layer = 'distinct'), 0) AS distinct_net,
           coalesce(sum(net) FILTER (layer = 'legacy'), 0) AS legacy_net
    FROM (SELECT *, if(transaction_type IN ('SALE', 'SHIPPING', 'CANCELLATION'), revenue, 0) AS net FROM layers)
    GROUP BY ALL
)
SELECT year_month, current_net, removed_lines, distinct_net - current_net AS duplicate_effect,
       legacy_net - distinct_net AS rule_effect, legacy_net
FROM months
