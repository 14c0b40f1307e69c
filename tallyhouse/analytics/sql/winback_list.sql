WITH favourites AS (
    SELECT customer_id, first(stock_code ORDER BY amount DESC, stock_code) AS favourite_code
    FROM (SELECT customer_id, stock_code, sum(revenue) AS amount FROM ${product_sale_lines} GROUP BY ALL)
    GROUP BY ALL
)
SELECT customer_id, row_number() OVER (ORDER BY monetary DESC NULLS LAST, customer_id) AS priority, country,
       recency_days, frequency, monetary, favourite_code
FROM ${mart_rfm} JOIN ${dim_customer} USING (customer_key) LEFT JOIN favourites USING (customer_id)
WHERE segment = 'At-Risk'
