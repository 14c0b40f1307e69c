WITH RECURSIVE items AS MATERIALIZED (
    SELECT *, greatest(10, all_baskets * 0.005) AS needed
    FROM (SELECT *, count(DISTINCT invoice_no) OVER () AS all_baskets FROM ${basket_items})
    QUALIFY count(*) OVER (PARTITION BY stock_code) >= needed
), found(invoice_no, codes, last_code, set_size, all_baskets) AS (
    SELECT invoice_no, stock_code, stock_code, 1, all_baskets FROM items
    UNION ALL
    SELECT invoice_no, codes || '|' || stock_code, stock_code, set_size + 1, items.all_baskets
    FROM found JOIN items USING (invoice_no)
    WHERE stock_code > last_code AND set_size < 4
    QUALIFY count(*) OVER (PARTITION BY codes, stock_code) >= needed
)
SELECT codes, set_size, count(*) AS baskets, count(*) / all_baskets AS support
FROM found
WHERE set_size > 1
GROUP BY codes, set_size, all_baskets
