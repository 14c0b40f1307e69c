WITH RECURSIVE wordings AS MATERIALIZED (
    SELECT stock_code, upper(description) AS name, count(*) AS uses,
           sum(count(*)) OVER (PARTITION BY stock_code) AS all_uses
    FROM ${product_sale_lines} GROUP BY 1, 2
), traits AS (
    SELECT stock_code, 'name' AS kind, name AS trait FROM wordings
    WHERE uses >= 2 AND 5 * uses >= all_uses AND name NOT IN ('', 'NAN', 'NONE')
    UNION
    SELECT stock_code, 'code', upper(regexp_replace(stock_code, '\A[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+\z', '', 'g'))
    FROM wordings
), links AS MATERIALIZED (
    SELECT DISTINCT a.stock_code AS source, b.stock_code AS target FROM traits a JOIN traits b USING (kind, trait)
), reached(stock_code, start) AS (
    SELECT source, source FROM links GROUP BY source HAVING min(target) = source
    UNION
    SELECT target, start FROM reached JOIN links ON source = stock_code WHERE target > start
)
SELECT stock_code, min(start) AS family_code, count(*) OVER (PARTITION BY min(start)) AS family_size
FROM reached
GROUP BY stock_code
