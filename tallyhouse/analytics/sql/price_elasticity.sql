SELECT stock_code, line_count, if(abs(slope) < 1e-9, 0, slope) AS elasticity,
       if(abs(constant) < 1e-9, 0, constant) AS intercept, if(fit < 1e-9, 0, fit) AS r_squared
FROM (SELECT stock_code, count(*) AS line_count, covar_pop(y, x) / var_pop(x) AS slope,
             avg(y) - slope * avg(x) AS constant, corr(y, x) ** 2 AS fit
      FROM (SELECT stockcode AS stock_code, price, quantity, ln(quantity) AS y, ln(price) AS x
            FROM ${raw_lines}
            WHERE quantity > 0 AND price > 0 AND upper(invoice[1]) NOT IN ('A', 'C')
              AND upper(stockcode) NOT IN ${non_product_codes})
      GROUP BY stock_code
      HAVING count(*) >= 20 AND count(DISTINCT price) > 1 AND count(DISTINCT quantity) > 1)
