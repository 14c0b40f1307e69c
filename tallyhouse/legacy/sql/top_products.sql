SELECT (row_number() OVER (ORDER BY total_revenue DESC, stock_code))::INT AS place, *
FROM (SELECT stock_code, products.description, sum(coalesce(revenue, 0)) AS total_revenue,
             sum(coalesce(quantity, 0))::BIGINT AS total_qty
      FROM ${legacy_clean_lines} JOIN ${legacy_dim_product} AS products USING (stock_code)
      WHERE transaction_type = 'SALE' AND is_product
      GROUP BY ALL)
QUALIFY place <= 10
