WITH articles AS (
    SELECT strftime(month_start, '%Y-%m') AS year_month, stock_code, sum(quantity)::DOUBLE AS q,
           sum(quantity * unit_price::DOUBLE) / q AS p, dense_rank() OVER (ORDER BY month_start) AS place
    FROM ${product_sale_lines}
    WHERE quantity > 0 AND unit_price > 0
    GROUP BY month_start, stock_code
), links AS (
    SELECT n.year_month, count(o.q) AS matched_products,
           coalesce(sqrt(sum(n.p * o.q) / sum(o.p * o.q) * sum(n.p * n.q) FILTER (o.q > 0) / sum(o.p * n.q)), 1)
               AS price_link,
           coalesce(sqrt(sum(o.p * n.q) / sum(o.p * o.q) * sum(n.p * n.q) FILTER (o.q > 0) / sum(n.p * o.q)), 1)
               AS volume_link
    FROM articles AS n LEFT JOIN articles AS o ON o.stock_code = n.stock_code AND o.place = n.place - 1
    GROUP BY ALL
)
SELECT *, 100 * product(price_link) OVER (ORDER BY year_month) AS price_index FROM links
