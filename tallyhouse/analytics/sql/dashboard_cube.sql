SELECT coalesce(in_month, '(all)') AS year_month, coalesce(on_day, '(all)') AS day_name,
       coalesce(in_country, '(all)') AS country,
       sum(coalesce(revenue, 0)) AS net_revenue, count(DISTINCT invoice_no) AS order_count,
       count(DISTINCT customer_id) AS customers,
       -coalesce(sum(revenue) FILTER (transaction_type = 'CANCELLATION'), 0)::DOUBLE
           / nullif(sum(revenue) FILTER (transaction_type = 'SALE'), 0) AS return_rate
FROM (SELECT *, strftime(invoice_date, '%Y-%m') AS in_month, dayname(invoice_date) AS on_day,
             coalesce(country, 'Unknown') AS in_country
      FROM ${stage_invoice_lines}
      WHERE transaction_type IN ('SALE', 'SHIPPING', 'CANCELLATION'))
GROUP BY CUBE (in_month, on_day, in_country)
HAVING count(*) > 0
