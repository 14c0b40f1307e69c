WITH sold AS (
    SELECT *, md5(customer_id::VARCHAR) AS customer_key FROM ${stage_invoice_lines}
    WHERE transaction_type = 'SALE' AND customer_id IS NOT NULL
), earlier AS (
    WITH measures AS (
        SELECT customer_key, min(DATE '2010-12-10' - invoice_date) AS recency_days,
               count(DISTINCT invoice_no) AS frequency, sum(revenue) AS monetary, customer_key AS tie_break
        FROM sold WHERE invoice_date < '2010-12-10' GROUP BY customer_key
    )
    FROM ${scored_customers}
), spent AS (SELECT customer_key, sum(revenue) AS amount FROM sold WHERE invoice_date >= '2010-12-10' GROUP BY ALL),
moves AS (
    SELECT coalesce(earlier.segment, 'None') AS from_segment, latest.segment AS to_segment, count(*) AS customers,
           coalesce(sum(amount), 0) AS later_revenue
    FROM ${mart_rfm} AS latest LEFT JOIN earlier USING (customer_key) LEFT JOIN spent USING (customer_key)
    GROUP BY ALL
)
SELECT from_segment, to_segment, customers, customers / sum(customers) OVER (PARTITION BY from_segment) AS share,
       later_revenue
FROM moves
