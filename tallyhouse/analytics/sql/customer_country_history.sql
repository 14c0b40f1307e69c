WITH instants AS (
    SELECT customer_id, invoice_ts, min(country) AS country FROM ${stage_invoice_lines}
    WHERE customer_id IS NOT NULL AND country IS NOT NULL GROUP BY ALL
), changes AS (
    FROM instants QUALIFY country IS DISTINCT FROM lag(country) OVER (PARTITION BY customer_id ORDER BY invoice_ts)
)
SELECT customer_id, (row_number() OVER in_time)::INT AS version, country, invoice_ts AS valid_from,
       lead(invoice_ts) OVER in_time AS valid_to, valid_to IS NULL AS is_current
FROM changes
WINDOW in_time AS (PARTITION BY customer_id ORDER BY invoice_ts)
