SELECT *, sum(revenue) OVER (PARTITION BY cohort_month ORDER BY month_number) AS cumulative_revenue,
       cumulative_revenue::DOUBLE / cohort_size AS revenue_per_customer
FROM (SELECT cohort_month, month_number, count(*) AS cohort_size, coalesce(sum(revenue), 0) AS revenue
      FROM ${customer_ages}
      GROUP BY ALL)
