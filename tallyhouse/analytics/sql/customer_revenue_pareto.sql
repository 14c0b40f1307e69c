SELECT customer_id, revenue, row_number() OVER best_first AS place,
       sum(revenue) OVER best_first AS cumulative_revenue, place / count(*) OVER () AS customer_share,
       cumulative_revenue::DOUBLE / nullif(sum(revenue) OVER (), 0) AS revenue_share
FROM (SELECT customer_id, sum(revenue) AS revenue FROM ${customer_sale_lines} GROUP BY ALL)
WINDOW best_first AS (ORDER BY revenue DESC, customer_id)
