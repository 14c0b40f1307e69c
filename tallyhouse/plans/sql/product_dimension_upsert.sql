WITH incoming AS (
    SELECT stock_code, first(wording ORDER BY uses DESC, wording) AS wording
    FROM (SELECT stock_code, if(description IN ('', 'nan', 'None'), NULL, description) AS wording,
                 count(*) FILTER (description NOT IN ('', 'nan', 'None')) AS uses
          FROM ${stage_invoice_lines} WHERE stock_code IS NOT NULL GROUP BY ALL)
    GROUP BY ALL
)
SELECT product_key, stock_code, coalesce(wording, description) AS description, category,
       if(wording IS NOT NULL AND wording IS DISTINCT FROM description, 'updated', 'unchanged') AS action
FROM product_register LEFT JOIN incoming USING (stock_code)
UNION ALL
SELECT (SELECT greatest(max(product_key), 0) FROM product_register) + row_number() OVER (ORDER BY stock_code),
       stock_code, wording, NULL, 'inserted'
FROM incoming ANTI JOIN product_register USING (stock_code)
