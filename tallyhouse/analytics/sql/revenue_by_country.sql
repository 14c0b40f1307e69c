SELECT *, net_revenue::DOUBLE / nullif(sum(net_revenue) OVER (), 0) AS revenue_share
FROM (SELECT coalesce(customers.country, 'Unknown') AS country, sum(coalesce(revenue, 0)) AS net_revenue,
             count(DISTINCT invoice_no) AS order_count, count(DISTINCT customer_id) AS customers
      FROM ${stage_invoice_lines} LEFT JOIN ${dim_customer} AS customers USING (customer_id)
      WHERE transaction_type IN ('SALE', 'SHIPPING', 'CANCELLATION')
      GROUP BY 1)
