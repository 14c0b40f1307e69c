-- Each row of a relation named cleaned, with one flag per limit of the star.
SELECT *, MAP {
    'not_null:stock_code': stock_code IS NULL,
    'not_null:quantity': quantity IS NULL,
    'not_null:unit_price': unit_price IS NULL,
    'not_null:country': customer_id IS NOT NULL AND country IS NULL,
    'max_length:invoice_no': length(invoice_no) > 20,
    'max_length:stock_code': length(stock_code) > 20,
    'max_length:description': length(description) > 255,
    'max_length:country': customer_id IS NOT NULL AND length(country) > 50,
    'range:quantity': quantity NOT BETWEEN -2147483648 AND 2147483647,
    'range:unit_price': abs(round(unit_price::DECIMAL(19, 9), 2)) >= 100000000,
    'range:revenue': abs(revenue) >= 10000000000
} AS breaches
FROM cleaned
