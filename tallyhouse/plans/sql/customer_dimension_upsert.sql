WITH incoming AS (
    SELECT customer_id::BIGINT::VARCHAR AS customer_id, country, min(invoicedate) AS first_seen
    FROM ${raw_lines} WHERE customer_id IS NOT NULL AND country IS NOT NULL GROUP BY ALL
)
SELECT customer_key, customer_id, country, 'kept' AS action FROM customer_register
UNION ALL
SELECT (SELECT greatest(max(customer_key), 0) FROM customer_register)
           + row_number() OVER (ORDER BY first_seen, customer_id::BIGINT, country),
       customer_id, country, 'inserted'
FROM incoming ANTI JOIN customer_register USING (customer_id, country)
