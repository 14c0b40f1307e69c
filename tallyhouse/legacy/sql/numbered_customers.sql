-- The customer dimension of a relation named clean.
SELECT row_number() OVER (ORDER BY min(invoice_date), customer_id::BIGINT, country NULLS FIRST) AS customer_key,
       customer_id, country
FROM clean
WHERE customer_id IS NOT NULL
GROUP BY customer_id, country
UNION ALL
VALUES (-1, 'UNKNOWN', 'Unknown')
