WITH measures AS (
    SELECT md5(customer_id::VARCHAR) AS customer_key, min(DATE '2011-12-10' - invoice_date)::INT AS recency_days,
           count(DISTINCT invoice_no) AS frequency, sum(revenue) AS monetary, customer_key AS tie_break
    FROM ${stage_invoice_lines}
    WHERE transaction_type = 'SALE' AND customer_id IS NOT NULL
    GROUP BY customer_id
)
FROM ${scored_customers}
