-- Steps through each customer's holding of an article, which can't fall below nothing.
WITH RECURSIVE moves AS (
    SELECT customer_id, stock_code, invoice_ts AS cancelled_at,
           coalesce(sum(quantity) FILTER (transaction_type = 'SALE'), 0)::BIGINT AS bought,
           -coalesce(sum(quantity) FILTER (transaction_type = 'CANCELLATION'), 0)::BIGINT AS returned_units
    FROM ${stage_invoice_lines}
    WHERE upper(stock_code) NOT IN ${non_product_codes} AND customer_id IS NOT NULL
    GROUP BY ALL
), returns AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY customer_id, stock_code ORDER BY cancelled_at) AS step
    FROM (SELECT * EXCLUDE (bought), (sum(bought) OVER so_far)::BIGINT AS bought_so_far,
                 (sum(returned_units) OVER so_far)::BIGINT AS returned_so_far
          FROM moves WINDOW so_far AS (PARTITION BY customer_id, stock_code ORDER BY cancelled_at))
    WHERE returned_units <> 0
), holdings AS (
    SELECT DISTINCT customer_id, stock_code, 0::BIGINT AS step, 0::BIGINT AS bought_before, 0::BIGINT AS held
    FROM returns
    UNION ALL
    SELECT customer_id, stock_code, returns.step, bought_so_far,
           greatest(held, 0) + bought_so_far - bought_before - returned_units
    FROM holdings JOIN returns USING (customer_id, stock_code)
    WHERE returns.step = holdings.step + 1
)
SELECT returns.* EXCLUDE (step), -held AS excess_units
FROM returns JOIN holdings USING (customer_id, stock_code, step)
WHERE held < 0
