SELECT *, guest_revenue::DOUBLE / nullif(revenue, 0) AS guest_share
FROM (SELECT coalesce(country, 'Unknown') AS country, year(invoice_date)::INT AS year, count(*) AS line_count,
             count(*) - count(customer_id) AS guest_lines, sum(revenue) AS revenue,
             sum(if(customer_id IS NULL, revenue, 0)) AS guest_revenue
      FROM ${sale_lines}
      GROUP BY 1, 2)
