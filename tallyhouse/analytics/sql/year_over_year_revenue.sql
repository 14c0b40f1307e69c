WITH sold AS ${sale_lines},
months AS (
    SELECT month_start, sum(revenue) AS revenue, max(invoice_date) AS last_sale,
           month_start = (SELECT max(month_start) FROM sold) AND max(invoice_date) < last_day(month_start)
               AS is_partial
    FROM sold GROUP BY month_start
), compared AS (
    SELECT strftime(month_start, '%Y-%m') AS year_month, revenue, is_partial,
           (SELECT sum(sold.revenue) FROM sold
            WHERE sold.month_start = months.month_start - INTERVAL 1 YEAR
              AND (NOT is_partial OR day(invoice_date) <= day(last_sale))) AS prior_revenue
    FROM months
)
SELECT *, 100 * (revenue - prior_revenue)::DOUBLE / nullif(prior_revenue, 0) AS growth_pct FROM compared
