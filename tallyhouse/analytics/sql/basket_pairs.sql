WITH items AS (SELECT *, count(*) OVER (PARTITION BY stock_code) AS own_baskets FROM ${basket_items})
SELECT a.stock_code AS code_a, b.stock_code AS code_b, count(*) AS baskets, a.own_baskets AS baskets_a,
       b.own_baskets AS baskets_b,
       count(*) * (SELECT count(DISTINCT invoice_no) FROM items) / (a.own_baskets * b.own_baskets) AS lift
FROM items a JOIN items b ON a.invoice_no = b.invoice_no AND a.stock_code < b.stock_code
GROUP BY a.stock_code, b.stock_code, a.own_baskets, b.own_baskets
HAVING count(*) >= 5
