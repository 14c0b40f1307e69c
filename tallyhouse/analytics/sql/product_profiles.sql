SELECT *, CASE WHEN revenue_score = 5 AND units_score = 5 THEN 'best seller'
               WHEN revenue_score = 5 THEN 'hero'
               WHEN units_score = 5 THEN 'traffic driver'
               ELSE 'other' END AS profile
FROM (SELECT *, (ntile(5) OVER (ORDER BY revenue, stock_code))::INT AS revenue_score,
             (ntile(5) OVER (ORDER BY units, stock_code))::INT AS units_score
      FROM (SELECT stock_code, sum(revenue) AS revenue, sum(coalesce(quantity, 0))::BIGINT AS units
            FROM ${product_sale_lines} GROUP BY ALL))
