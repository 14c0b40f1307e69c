WITH lines AS (SELECT * REPLACE (customer_id::BIGINT::VARCHAR AS customer_id) FROM ${raw_lines}),
orphans AS (
    SELECT 'product' AS dimension, stockcode AS missing_value, invoicedate
    FROM lines ANTI JOIN product_register ON stock_code = stockcode
    UNION ALL
    SELECT 'customer', customer_id || '|' || country, invoicedate
    FROM lines ANTI JOIN customer_register USING (customer_id, country)
    UNION ALL
    SELECT 'date', invoicedate::DATE::VARCHAR, invoicedate
    FROM lines WHERE invoicedate::DATE NOT BETWEEN '2009-12-01' AND '2011-12-31'
)
SELECT dimension, missing_value, count(*) AS line_count, min(invoicedate) AS first_seen,
       max(invoicedate) AS last_seen
FROM orphans
WHERE missing_value IS NOT NULL
GROUP BY ALL
