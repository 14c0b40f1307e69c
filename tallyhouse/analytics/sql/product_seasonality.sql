SELECT stock_code, sum(sold)::BIGINT AS units, sum(if(month IN (9, 10, 11), sold, 0))::BIGINT AS peak_units,
       sum(if(month IN (12, 1, 2), sold, 0))::BIGINT AS lull_units, 4 * peak_units / units AS peak_index,
       first(month ORDER BY sold DESC, month)::INT AS best_month
FROM (SELECT stock_code, month(invoice_date) AS month, sum(coalesce(quantity, 0)) AS sold
      FROM ${product_sale_lines}
      WHERE invoice_date BETWEEN '2009-12-01' AND '2011-11-30'
      GROUP BY ALL)
GROUP BY stock_code
HAVING units > 0
