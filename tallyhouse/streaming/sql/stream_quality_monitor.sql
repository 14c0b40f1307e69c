SELECT sent_at::DATE AS sent_date, count(*) AS deliveries, count(DISTINCT message_id) AS messages,
       count(DISTINCT message_id) FILTER (stockcode IS NULL) AS null_code,
       count(DISTINCT message_id) FILTER (quantity IS NULL OR price IS NULL OR isnan(price)) AS null_revenue,
       count(DISTINCT message_id) FILTER (customer_id IS NULL OR isnan(customer_id)) AS guest_lines,
       count(DISTINCT message_id) FILTER (stockcode IS NOT NULL AND stock_code IS NULL) AS unknown_product
FROM invoice_feed LEFT JOIN (SELECT DISTINCT stock_code FROM product_register) ON stock_code = stockcode
GROUP BY ALL
