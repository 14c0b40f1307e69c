WITH winners AS (
    SELECT product_key, rule_id, rules.category AS ruled
    FROM product_register JOIN category_rules AS rules
      ON CASE WHEN contains(lower(description), lower(keyword)) THEN regexp_matches(
             lower(description), '(\A|[^\pL\p{Nd}])' || regexp_escape(lower(keyword)) || '([^\pL\p{Nd}]|\z)') END
    QUALIFY row_number() OVER (PARTITION BY product_key ORDER BY priority, rule_id) = 1
)
SELECT product_key, stock_code, rule_id, coalesce(category, ruled) AS category,
       CASE WHEN category IS NOT NULL THEN 'register' WHEN ruled IS NOT NULL THEN 'rule' ELSE 'none' END AS origin
FROM product_register LEFT JOIN winners USING (product_key)
