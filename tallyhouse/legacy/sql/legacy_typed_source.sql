-- The legacy type of each row of a relation named source_lines.
SELECT *,
       CASE WHEN invoice[1] = 'A' OR upper(stockcode) IN ('B', 'BANK CHARGES', 'AMAZONFEE') THEN 'ADJUSTMENT'
            WHEN invoice[1] = 'C' THEN 'CANCELLATION'
            WHEN quantity < 0 THEN 'WRITE_OFF'
            WHEN upper(stockcode) IN ('POST', 'DOT', 'C2') THEN 'SHIPPING'
            ELSE 'SALE' END AS legacy_type
FROM source_lines
