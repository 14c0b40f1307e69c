SELECT md5(customer_id::VARCHAR) AS customer_key, customer_id,
       first(country ORDER BY uses DESC, country NULLS FIRST) AS country
FROM (SELECT customer_id, country, count(customer_id) AS uses FROM ${stage_invoice_lines} GROUP BY ALL)
WHERE uses > 0
GROUP BY customer_id
UNION ALL
VALUES ('UNKNOWN', NULL, 'Unknown')
