SELECT md5(stock_code) AS product_key, stock_code,
       first(description ORDER BY uses DESC, description NULLS FIRST) AS description
FROM (SELECT stock_code, description, count(stock_code) AS uses FROM ${stage_invoice_lines} GROUP BY ALL)
WHERE uses > 0
GROUP BY stock_code
