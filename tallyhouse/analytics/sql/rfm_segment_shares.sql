SELECT segment, customers, total_revenue, customers / sum(customers) OVER () AS customer_share,
       total_revenue::DOUBLE / nullif(sum(total_revenue) OVER (), 0) AS revenue_share,
       avg_recency_days, avg_frequency
FROM (SELECT segment, count(*) AS customers, sum(coalesce(monetary, 0)) AS total_revenue,
             avg(recency_days) AS avg_recency_days, avg(frequency) AS avg_frequency
      FROM ${mart_rfm}
      GROUP BY ALL)
