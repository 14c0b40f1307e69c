WITH RECURSIVE edges AS MATERIALIZED (
    SELECT source, target, baskets / sum(baskets) OVER (PARTITION BY source) AS part
    FROM (SELECT unnest([code_a, code_b]) AS source, unnest([code_b, code_a]) AS target, baskets
          FROM ${basket_pairs})
), ranks(step, stock_code, neighbours, codes, score) AS (
    SELECT 0, source, count(*), count(*) OVER (), 1 / count(*) OVER () FROM edges GROUP BY source
    UNION ALL
    SELECT step + 1, target, count(*), codes, 0.15 / codes + 0.85 * sum(score * part)
    FROM ranks JOIN edges ON source = stock_code
    WHERE step < 20
    GROUP BY step, target, codes
)
SELECT stock_code, neighbours, score FROM ranks WHERE step = 20
