-- The product dimension of a relation named clean.
SELECT row_number() OVER (ORDER BY stock_code) AS product_key, stock_code,
       first(description ORDER BY uses DESC, description) AS description, NULL::VARCHAR AS category,
       upper(stock_code) NOT IN ${non_product_codes} AS is_product
FROM (SELECT stock_code, description, count(description) AS uses FROM clean GROUP BY ALL)
WHERE stock_code IS NOT NULL
GROUP BY stock_code
