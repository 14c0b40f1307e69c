WITH wide AS MATERIALIZED (
    SELECT *, transaction_type IN ('SALE', 'SHIPPING', 'CANCELLATION') AS net FROM ${mart_sales}
), headline AS (
    SELECT coalesce(sum(revenue) FILTER (net), 0) AS net_revenue, count(DISTINCT customer_id) AS customers,
           count(DISTINCT invoice_no) FILTER (net) AS orders,
           -coalesce(sum(revenue) FILTER (transaction_type = 'CANCELLATION'), 0) AS returned,
           sum(revenue) FILTER (transaction_type = 'SALE') AS sold
    FROM wide
), fractions AS (
    SELECT 'return_rate' AS label, (returned * 1000000)::HUGEINT AS part, nullif((sold * 100)::HUGEINT, 0) AS whole
    FROM headline
    UNION ALL SELECT 'avg_order_value', (net_revenue * 100)::HUGEINT, nullif(orders, 0) FROM headline
), figures AS (
    SELECT 'kpi' AS panel, 'net_revenue' AS label, net_revenue AS amount FROM headline
    UNION ALL SELECT 'kpi', 'customers', customers FROM headline
    UNION ALL SELECT 'kpi', label, sign(part) * sign(whole) * ((2 * abs(part) + abs(whole)) // (2 * abs(whole))) * 0.01
              FROM fractions
    UNION ALL SELECT 'country', coalesce(country, 'Unknown'), coalesce(sum(revenue), 0) FROM wide WHERE net GROUP BY 2
    UNION ALL (SELECT 'product', stock_code, coalesce(sum(revenue), 0) FROM wide
               WHERE transaction_type = 'SALE' AND upper(stock_code) NOT IN ${non_product_codes}
               GROUP BY 2 ORDER BY 3 DESC, 2 LIMIT 10)
    UNION ALL SELECT 'month', year_month, coalesce(revenue, 0) FROM ${mart_monthly_revenue}
    UNION ALL SELECT 'segment', segment, coalesce(sum(monetary), 0) FROM ${mart_rfm} GROUP BY 2
    UNION ALL SELECT 'cohort', cohort_month || '/' || month_number, retention_pct FROM ${mart_cohort_retention}
)
SELECT panel, label, amount::DECIMAL(38, 2) AS amount FROM figures
