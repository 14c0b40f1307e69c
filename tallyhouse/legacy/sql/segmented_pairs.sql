WITH measures AS (
    SELECT customer_id, country, min(DATE '2011-12-10' - invoice_date::DATE) AS recency_days,
           count(DISTINCT invoice_no) AS frequency, sum(coalesce(revenue, 0)) AS monetary,
           row_number() OVER (ORDER BY customer_id::BIGINT, country NULLS FIRST) AS tie_break
    FROM ${legacy_clean_lines}
    WHERE transaction_type = 'SALE' AND customer_id IS NOT NULL
    GROUP BY customer_id, country
)
FROM ${scored_customers}
