WITH clean AS ${accepted_sheet_lines}, measures AS (
    SELECT min(DATE '2011-12-10' - invoice_date::DATE) AS recency_days, count(DISTINCT invoice_no) AS frequency,
           sum(revenue) AS monetary, customer_key AS tie_break
    FROM clean JOIN ${numbered_customers} USING (customer_id, country)
    WHERE transaction_type = 'SALE'
    GROUP BY customer_key
)
SELECT segment, count(*) AS customers, sum(monetary) AS total_revenue
FROM ${scored_customers}
GROUP BY ALL
