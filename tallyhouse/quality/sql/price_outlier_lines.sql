WITH priced AS (FROM ${product_sale_lines} WHERE unit_price > 0),
usual AS (
    SELECT stock_code, list(unit_price ORDER BY unit_price)[(count(*) + 1) // 2] AS median_price
    FROM priced GROUP BY stock_code HAVING count(*) >= 10
)
SELECT invoice_no, stock_code, invoice_ts, unit_price, median_price
FROM priced JOIN usual USING (stock_code)
WHERE unit_price > 5 * median_price::DECIMAL(28, 9) OR 5 * unit_price::DECIMAL(28, 9) < median_price
