SELECT country, year_month,
       (row_number() OVER (PARTITION BY country, year_month ORDER BY revenue DESC, stock_code))::INT AS place,
       stock_code, revenue, units
FROM (SELECT coalesce(country, 'Unknown') AS country, strftime(invoice_date, '%Y-%m') AS year_month, stock_code,
             sum(revenue) AS revenue, sum(coalesce(quantity, 0))::BIGINT AS units
      FROM ${product_sale_lines}
      GROUP BY 1, 2, 3)
QUALIFY place <= 10
